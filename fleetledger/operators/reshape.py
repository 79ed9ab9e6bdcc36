"""Reshaping: cross-tabs over fixed value lists and wide-to-long measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import pct


def metric_matrix(df: DataFrame, rows: Sequence[str], col: Column, values: Sequence, numerator: str,
                  denominator: str | None = None, prefix: str = "c", scale: int = 2) -> DataFrame:
    """Cross-tab of a measure: ``rows`` as rows, one column per listed value.

    With a denominator the cell is 100 * sum(numerator) / sum(denominator),
    a ratio of sums; without one it is the sum. The value list is fixed by
    the caller, so the output schema never depends on the data and the
    pivot needs no extra pass to discover its columns.
    """
    keyed = df.withColumn("_col", col)
    sums = keyed.groupBy(*rows, "_col").agg(
        F.sum(numerator).alias("_n"), *([F.sum(denominator).alias("_d")] if denominator else []))
    cell = pct("_n", "_d", scale) if denominator else F.col("_n")
    cells = sums.select(*rows, "_col", cell.alias("_v"))
    piv = cells.groupBy(*rows).pivot("_col", list(values)).agg(F.first("_v"))
    names = [f"{prefix}{v:02d}" if isinstance(v, int) else f"{prefix}_{v}" for v in values]
    return piv.select(*rows, *[F.col(str(v)).alias(n) for v, n in zip(values, names)])


def melt_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str], value_type: str = "decimal(28,2)") -> DataFrame:
    """Wide measures to (measure, value) rows."""
    cast = df.select(*ids, *[F.col(m).cast(value_type).alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), "measure", "value")
