"""Planning ahead: expected demand, vehicles for upcoming reservations, and moves between branches.

Reservations are served in order of pick-up, so what one gets depends on those
before it. That order only matters within a branch and class (or, for moves, a
class), so these groups are worked off side by side, each in one pass over its
upcoming reservations.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Times in microseconds; a vehicle that never comes back is free at the end of time.
NEVER = (1 << 63) - 1


# --- demand -------------------------------------------------------------------

def demand_forecast(reservations: DataFrame, cut: dt.date, months: int = 3, history: int = 24, weight_of_year: float = 0.5) -> DataFrame:
    """Expected reservations for each branch and class in the ``months`` from ``cut`` on, with what came and the year before.

    A pair's level is its monthly mean over the last year, drawn towards that of the year before by ``weight_of_year``; the
    calendar month's share of all branches' demand over the ``history`` months gives it a season, and their last half-year
    against the same months a year earlier a trend. ``cut`` is the first day of a month, and only reservations before it
    teach. Reservations without a day, branch or class are left out.
    """
    day = F.to_date("rsrv_handover_date")
    rows = reservations.select(F.trunc(day, "month").alias("month"), F.col("brnc_code_handover").alias("brnc_code"), "vhgr_crs", (day < F.lit(cut)).alias("past"))
    rows = rows.where("month is not null and brnc_code is not null and vhgr_crs is not null")
    counts = rows.groupBy("month", "brnc_code", "vhgr_crs").agg(F.count("*").alias("n"), F.count_if("past").alias("known"))
    age = F.months_between(F.lit(cut), F.col("month"))
    known = counts.where("known > 0")

    level = known.groupBy("brnc_code", "vhgr_crs").agg(
        (F.coalesce(F.sum(F.when(age <= 12, F.col("known"))), F.lit(0)) / 12).alias("last"),
        (F.coalesce(F.sum(F.when((age > 12) & (age <= 24), F.col("known"))), F.lit(0)) / 12).alias("before"))
    # One row for each calendar month, and one for the trend: sums over all branches.
    recent = known.where(age <= history)
    season = recent.groupBy(F.month("month").alias("calendar")).agg((F.sum("known") / F.count_distinct("month")).alias("share"))
    season = season.withColumn("season", F.try_divide("share", season.select(F.avg("share")).scalar()))
    trend = known.select(F.try_divide(F.sum(F.when(age <= 6, F.col("known"))), F.sum(F.when((age > 12) & (age <= 18), F.col("known"))))).scalar()

    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(cut), i).cast("date")))
    grid = level.select("*", ahead.alias("month"))
    year_ago = counts.select(F.add_months("month", 12).alias("month"), "brnc_code", "vhgr_crs", F.col("n").alias("last_year"))
    actual = counts.select("month", "brnc_code", "vhgr_crs", F.col("n").alias("actual"))
    keys = ["month", "brnc_code", "vhgr_crs"]
    rows = grid.join(actual, keys, "left").join(year_ago, keys, "left")
    rows = rows.join(F.broadcast(season), F.month("month") == F.col("calendar"), "left")
    steady = F.least(F.greatest(F.coalesce(trend, F.lit(1.0)), F.lit(0.5)), F.lit(2.0))
    mean = (F.col("last") + F.col("before") * steady * weight_of_year) / (1 + weight_of_year)
    return rows.select("month", "brnc_code", "vhgr_crs", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
                       F.coalesce("last_year", F.lit(0)).cast("bigint").alias("last_year"), (mean * F.coalesce("season", F.lit(1.0))).alias("forecast"))


# --- vehicles for upcoming reservations -------------------------------------------

def _micros(column: str) -> Column:
    """A time as it reads, in microseconds; no time zone skips or repeats an hour."""
    of_day = F.hour(column) * 3600 + F.minute(column) * 60 + F.date_part(F.lit("SECONDS"), column)
    return F.unix_date(F.to_date(column)).cast("bigint") * 86_400_000_000 + (of_day * 1_000_000).cast("bigint")


def upcoming(reservations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Open reservations picked up at or after ``as_of``, with their period in microseconds."""
    start = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return reservations.where((F.col("rsrv_status") == "Open") & (F.col("rsrv_handover_datm") >= start)).select(
        "rsrv_resn", "brnc_code_handover", "vhgr_crs", "rsrv_handover_datm", _micros("rsrv_handover_datm").alias("first"),
        F.coalesce(_micros("rsrv_return_datm"), F.lit(NEVER)).alias("last"))


def fleet_in_service(vehicles: DataFrame) -> DataFrame:
    """Vehicles that aren't grounded, with the time from which each is free."""
    free = F.when(F.col("vhcl_on_rent_flg") == 1, F.coalesce(_micros("vhcl_return_date"), F.lit(NEVER))).otherwise(F.lit(-NEVER))
    return vehicles.where("vhcl_grounded_date is null and brnc_code is not null and vhcl_group is not null").select(
        "vhcl_int_num", F.col("brnc_code").alias("branch"), F.col("vhcl_group").alias("class"), free.alias("free"))


def _serve(key: tuple, bookings: pa.Table, fleet: pa.Table) -> pa.Table:
    """The free vehicle of lowest number for each reservation of one branch and class, in order of pick-up."""
    waiting = [(free, number) for free, number in zip(fleet["free"].to_pylist(), fleet["vhcl_int_num"].to_pylist())]
    heapq.heapify(waiting)
    ready, given = [], []
    bookings = bookings.sort_by([("first", "ascending"), ("rsrv_resn", "ascending")])
    for first, last in zip(bookings["first"].to_pylist(), bookings["last"].to_pylist()):
        while waiting and waiting[0][0] <= first:
            heapq.heappush(ready, heapq.heappop(waiting)[1])
        given.append(heapq.heappop(ready) if ready else None)
        if given[-1] is not None:
            heapq.heappush(waiting, (last, given[-1]))
    return pa.table({"rsrv_resn": bookings["rsrv_resn"], "vhcl_int_num": pa.array(given, pa.int64())})


def reservation_assignment(reservations: DataFrame, vehicles: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A vehicle for each upcoming reservation, served in order of pick-up; ``at_risk`` where none is free.

    A reservation takes the free vehicle of lowest number of its branch and class, until its return. Without a branch or a
    class it gets none. A vehicle whose return isn't known never becomes free.
    """
    bookings = upcoming(reservations, as_of)
    wanted = bookings.where("brnc_code_handover is not null and vhgr_crs is not null")
    given = (wanted.groupBy(F.col("brnc_code_handover").alias("branch"), F.col("vhgr_crs").alias("class"))
             .cogroup(fleet_in_service(vehicles).groupBy("branch", "class")).applyInArrow(_serve, "rsrv_resn bigint, vhcl_int_num bigint"))
    return bookings.join(given, "rsrv_resn", "left").select("rsrv_resn", "brnc_code_handover", "vhgr_crs", "rsrv_handover_datm", "vhcl_int_num",
                                                            F.col("vhcl_int_num").isNull().alias("at_risk"))


def _borrow(key: tuple, needs: pa.Table, fleet: pa.Table) -> pa.Table:
    """The free vehicle of lowest number at another branch for each reservation at risk of one class."""
    busy, branch_of = defaultdict(list), {}
    for number, branch, first, last in zip(*(fleet[c].to_pylist() for c in ("vhcl_int_num", "branch", "first", "last"))):
        branch_of[number] = branch
        if first is not None:
            busy[number].append((first, last))
    numbers, given = sorted(branch_of), []
    needs = needs.sort_by([("first", "ascending"), ("rsrv_resn", "ascending")])
    for branch, first, last in zip(*(needs[c].to_pylist() for c in ("brnc_code_handover", "first", "last"))):
        free = (n for n in numbers if branch_of[n] != branch and all(last <= a or b <= first for a, b in busy[n]))
        given.append(next(free, None))
        if given[-1] is not None:
            busy[given[-1]].append((first, last))
    return pa.table({"rsrv_resn": needs["rsrv_resn"], "vhcl_int_num": pa.array(given, pa.int64()),
                     "from_branch": pa.array([branch_of.get(n) for n in given], pa.int32())})


def fleet_rebalancing(reservations: DataFrame, vehicles: DataFrame, assignment: DataFrame, as_of: dt.datetime) -> DataFrame:
    """For each reservation at risk, a vehicle of its class that another branch can spare for the whole period.

    ``assignment`` is that of ``reservation_assignment``. Reservations are served in order of pick-up and take the free
    vehicle of lowest number. A vehicle isn't free while it is on rent, assigned or lent; periods may touch.
    """
    periods = upcoming(reservations, as_of).select("rsrv_resn", "first", "last")
    assigned = assignment.join(periods, "rsrv_resn")
    needs = assigned.where("at_risk and brnc_code_handover is not null and vhgr_crs is not null")
    fleet = fleet_in_service(vehicles)
    nothing = F.lit(None).cast("bigint")
    busy = (fleet.select("vhcl_int_num", "branch", "class", F.when(F.col("free") > -NEVER, -NEVER).cast("bigint").alias("first"),
                         F.when(F.col("free") > -NEVER, F.col("free")).otherwise(nothing).alias("last"))
            .union(fleet.join(assigned.where("not at_risk").select("vhcl_int_num", "first", "last"), "vhcl_int_num")
                   .select("vhcl_int_num", "branch", "class", "first", "last")))
    lent = needs.groupBy(F.col("vhgr_crs").alias("class")).cogroup(busy.groupBy("class")).applyInArrow(
        _borrow, "rsrv_resn bigint, vhcl_int_num bigint, from_branch int")
    return needs.drop("vhcl_int_num").join(lent, "rsrv_resn").select(
        "rsrv_resn", "vhgr_crs", F.col("rsrv_handover_datm").alias("needed_at"), F.col("brnc_code_handover").alias("to_branch"), "vhcl_int_num", "from_branch")
