"""Intervals of days: expansion, overlaps and counts.

Counting how many intervals cover a day needs no row for each day of each
interval: ``uncovered`` leaves out what earlier intervals of a group cover
already, and ``covered_by_day`` adds up where intervals begin and end.

Both ends are inclusive; a reversed interval gives no rows (``sequence``
alone would count backwards, so it is guarded). Open ends are closed at
a caller-given date before expanding, so no interval runs unbounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rentals import return_date


def day_sequence(start: Column, end: Column) -> Column:
    """Array of days start..end, empty when reversed or either end is NULL."""
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end), F.sequence(start, end)) \
        .otherwise(F.array().cast("array<date>"))


def rental_span(as_of: dt.date, cap: bool = False) -> tuple[Column, Column]:
    """(start, end) days of a rental; an open or unknown return runs to as_of."""
    start = F.to_date("rntl_handover_date")
    end = F.coalesce(return_date(F.col("rntl_return_date")), F.lit(as_of))
    if cap:
        end = F.least(end, F.lit(as_of))
    return start, end


def rental_days(rentals: DataFrame, as_of: dt.date, cap: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (rental, covered day)."""
    start, end = rental_span(as_of, cap)
    return rentals.select("rntl_mvnr", *keep, F.explode(day_sequence(start, end)).alias("day"))


def uncovered(intervals: DataFrame, group: list[str]) -> DataFrame:
    """Intervals ``first`` to ``last`` without the days that earlier ones of the same group cover.

    Adds ``new_first``; from there to ``last``, the intervals of a group cover the same days as before, but each once. An
    interval that brings no new day has a ``new_first`` after its ``last``.
    """
    earlier = Window.partitionBy(*group).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return intervals.withColumn("new_first", F.greatest("first", F.date_add(F.max("last").over(earlier), 1)))


def covered_by_day(intervals: DataFrame, key: str) -> DataFrame:
    """How many intervals ``first`` to ``last`` of each key cover a day: ``key``, ``day`` and ``n``, for days with any.

    Each interval is one more on its first day and one less after its last. The running sum sees a row for each key and
    day, which the calendar bounds.
    """
    whole = intervals.where(F.col("first") <= F.col("last"))
    ends = whole.select(key, F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("more")),
                                              F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("more")))))
    changes = ends.groupBy(key, "day").agg(F.sum("more").alias("more"))
    spine = (changes.groupBy(key).agg(F.min("day").alias("low"), F.max("day").alias("high"))
             .select(key, F.explode(F.sequence("low", "high")).alias("day"), F.lit(0).cast("long").alias("more")))
    running = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.union(spine).groupBy(key, "day").agg(F.sum("more").alias("more"))
            .select(key, "day", F.sum("more").over(running).alias("n")).where("n > 0"))
