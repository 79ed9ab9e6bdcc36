"""Fleet, occupancy and daily-close marts.

Intervals (rentals, reservations, in-fleet periods) are turned into day
rows only where a per-day distinct count needs them; totals use interval
arithmetic. Windows run only over pre-aggregated per-day rows, whose count
is bounded by the calendar, never over raw facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lights import light
from ..functions.money import dec_ratio, money, pct, ratio
from .intervals import covered_by_day, uncovered
from .rentals import real_vehicle, return_date


def fleet_by_branch_day(vehicles: DataFrame, as_of: dt.date) -> DataFrame:
    """Vehicles in fleet at their current branch, per (brnc_code, day) up to as_of, for days with any.

    A vehicle is in fleet on a day when first check-in <= day and it is not
    grounded on or before that day.
    """
    last_day = F.least(F.coalesce(F.date_sub(F.to_date("vhcl_grounded_date"), 1), F.lit(as_of)), F.lit(as_of))
    in_fleet = vehicles.where(F.col("brnc_code").isNotNull()).select("brnc_code", F.to_date("vhcl_first_ci_date").alias("first"), last_day.alias("last"))
    return covered_by_day(in_fleet, "brnc_code").withColumnRenamed("n", "fleet")


def daily_branch_close(rentals: DataFrame, rental_charges: DataFrame, vehicles: DataFrame,
                       reservations: DataFrame, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Daily close per (branch, day) up to as_of, from ``since`` on if given.

    Handovers and returns by their branches and days; revenue is every
    charge line (all revisions and repeats, as the source close does) of
    the rentals handed over there that day; fleet counts vehicles in fleet
    at their current branch; rented counts distinct real vehicles on rent
    that day, at their current branch; open reservations count 'Open'
    reservations whose planned dates cover the day, at their handover
    branch. Each measure is aggregated on its own, the key set is the
    union of all measures' keys, and one final aggregation merges them.
    Days on rent and open reservations are counted by where intervals begin
    and end, without a row for each of their days. Only rentals and
    reservations that touch the period count, from its first day on; only
    charges of its handovers are summed.
    """
    lim = F.lit(as_of)
    hd = F.to_date("rntl_handover_date")
    rd = return_date(F.col("rntl_return_date"))
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast("decimal(28,5)")

    def measure(df: DataFrame, **vals: Column) -> DataFrame:
        base = {"handovers": zero, "returns": zero, "revenue": zero_money, "rented": zero, "open_res": zero}
        base.update(vals)
        return df.select("brnc_code", "day", *[v.alias(k) for k, v in base.items()])

    r = rentals.select("rntl_mvnr", "brnc_code_handover", "brnc_code_return", "vhcl_int_num",
                       "rntl_handover_date", "rntl_return_date")
    if since is not None:
        first = F.lit(since)
        r = r.where((hd >= first) | (rd >= first) | rd.isNull())
        reservations = reservations.where(F.to_date("rsrv_return_date") >= first)
        rental_charges = rental_charges.join(r.where(hd.between(first, lim)).select(F.col("rntl_mvnr").alias("chra_mvnr")), "chra_mvnr", "left_semi")
    in_period = lambda day: day <= lim if since is None else day.between(F.lit(since), lim)
    from_first = lambda day: day if since is None else F.when(day.isNotNull(), F.greatest(day, F.lit(since)))
    handovers = (r.where(in_period(hd)).groupBy(F.col("brnc_code_handover").alias("brnc_code"), hd.alias("day"))
                 .agg(F.count(F.lit(1)).alias("n")))
    returns = (r.where(in_period(rd)).groupBy(F.col("brnc_code_return").alias("brnc_code"), rd.alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    per_contract = (rental_charges.groupBy(F.col("chra_mvnr").alias("rntl_mvnr"))
                    .agg(F.sum("chra_value_local").alias("v")))
    revenue = (r.where(in_period(hd)).join(per_contract, "rntl_mvnr")
               .groupBy(F.col("brnc_code_handover").alias("brnc_code"), hd.alias("day"))
               .agg(F.sum("v").alias("v")))
    on_rent = r.where(real_vehicle(F.col("vhcl_int_num"))).select(
        "vhcl_int_num", from_first(hd).alias("first"), F.least(F.coalesce(rd, lim), lim).alias("last"))
    on_rent = uncovered(on_rent.where("first <= last"), ["vhcl_int_num"]).select("vhcl_int_num", F.col("new_first").alias("first"), "last")
    veh_branch = vehicles.select(F.col("vhcl_int_num").alias("_v"), F.col("brnc_code"))
    rented = covered_by_day(on_rent.where("first <= last").join(veh_branch, on_rent["vhcl_int_num"] == veh_branch["_v"], "left"), "brnc_code")
    planned = reservations.where(F.col("rsrv_status") == F.lit("Open")).select(
        F.col("brnc_code_handover").alias("brnc_code"), from_first(F.to_date("rsrv_handover_date")).alias("first"),
        F.least(F.to_date("rsrv_return_date"), F.when(F.col("rsrv_return_date").isNotNull(), lim)).alias("last"))
    open_res = covered_by_day(planned, "brnc_code")

    stacked = (measure(handovers, handovers=F.col("n"))
               .unionByName(measure(returns, returns=F.col("n")))
               .unionByName(measure(revenue, revenue=F.col("v").cast("decimal(28,5)")))
               .unionByName(measure(rented, rented=F.col("n")))
               .unionByName(measure(open_res, open_res=F.col("n"))))
    keyed = stacked.groupBy("brnc_code", "day").agg(
        F.sum("handovers").alias("handovers"), F.sum("returns").alias("returns"),
        F.sum("revenue").alias("revenue"), F.sum("rented").alias("rented"),
        F.sum("open_res").alias("open_reservations"))
    out = keyed.join(fleet_by_branch_day(vehicles, as_of), ["brnc_code", "day"], "left")
    fl = F.coalesce(F.col("fleet"), zero)
    return out.select(
        "brnc_code", "day",
        F.col("handovers").cast("bigint").alias("handovers"),
        F.col("returns").cast("bigint").alias("returns"),
        money("revenue", 0).alias("revenue_local"),
        fl.alias("fleet"),
        F.col("rented").cast("bigint").alias("rented"),
        F.col("open_reservations").cast("bigint").alias("open_reservations"),
        F.greatest(fl - F.col("rented"), zero).cast("bigint").alias("available"),
        F.greatest(fl - F.col("rented") - F.col("open_reservations"), zero).cast("bigint").alias("net_available"),
    )


def _period(close: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    c = close
    if date_from is not None:
        c = c.where(F.col("day") >= F.lit(date_from))
    if date_to is not None:
        c = c.where(F.col("day") <= F.lit(date_to))
    return c


def _branch_day_occupancy() -> Column:
    return F.when(F.col("fleet") > 0, F.col("rented").cast("double") * 100.0 / F.col("fleet").cast("double"))


def period_kpis(close: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """One row of period totals from the daily close."""
    c = _period(close, date_from, date_to)
    agg = c.agg(
        F.sum("revenue_local").alias("revenue_local"),
        F.coalesce(F.sum("handovers"), F.lit(0)).alias("rentals"),
        F.coalesce(F.sum("returns"), F.lit(0)).alias("returns"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("brnc_code").alias("active_branches"),
        F.avg(_branch_day_occupancy()).alias("_occ"))
    return agg.select(
        F.col("revenue_local").cast("decimal(28,0)").alias("revenue_local"),
        F.col("rentals").cast("bigint").alias("rentals"),
        F.col("returns").cast("bigint").alias("returns"),
        "active_days", "active_branches",
        dec_ratio("revenue_local", "rentals", 0).alias("ticket_local"),
        F.round(ratio("returns", "rentals"), 4).alias("returns_per_rental"),
        F.round(ratio("rentals", "active_days"), 2).alias("rentals_per_day"),
        F.round("_occ", 2).alias("mean_occupancy_pct"))


def daily_trend(close: DataFrame, date_from: dt.date, date_to: dt.date, by_branch: bool = True) -> DataFrame:
    """Rentals, returns and revenue per day (and branch)."""
    c = _period(close, date_from, date_to)
    keys = [F.col("day"), F.col("brnc_code") if by_branch else F.lit(None).cast("int").alias("brnc_code")]
    return c.groupBy(*keys).agg(
        F.sum("handovers").cast("bigint").alias("rentals"),
        F.sum("returns").cast("bigint").alias("returns"),
        F.sum("revenue_local").cast("decimal(28,0)").alias("revenue_local"))


def period_branch_ranking(close: DataFrame, branches: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Branches by period revenue; idle branches stay with zeros.

    The ranking window sees one row per branch (a fixed handful).
    """
    c = _period(close, date_from, date_to)
    per = c.groupBy("brnc_code").agg(
        F.sum("revenue_local").alias("_rev"), F.sum("handovers").alias("_rent"),
        F.count_if(F.col("handovers") > 0).alias("_active"),
        F.avg(_branch_day_occupancy()).alias("_occ"))
    b = branches.select("brnc_code", "brnc_name").join(per, "brnc_code", "left")
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(28,0)")
    w = Window.orderBy(F.desc("revenue_local"), F.asc("brnc_code"))
    return (b.select("brnc_code", "brnc_name", rev.alias("revenue_local"),
                     F.coalesce(F.col("_rent"), F.lit(0)).cast("bigint").alias("rentals"),
                     F.coalesce(F.col("_active"), F.lit(0)).cast("bigint").alias("active_days"),
                     F.round("_occ", 2).alias("mean_occupancy_pct"))
            .withColumn("rank", F.row_number().over(w))
            .select("brnc_code", "brnc_name", "rank", "revenue_local", "rentals", "active_days", "mean_occupancy_pct"))


def daily_occupancy(close: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    """Per day over all branches: fleet, rented, pending, availability and occupancy."""
    c = _period(close, date_from, date_to)
    d = c.groupBy("day").agg(
        F.sum("fleet").cast("bigint").alias("fleet"), F.sum("rented").cast("bigint").alias("rented"),
        F.sum("open_reservations").cast("bigint").alias("pending"),
        F.sum("available").cast("bigint").alias("available"),
        F.sum("net_available").cast("bigint").alias("net_available"))
    return d.withColumn("occupancy_pct", pct("rented", F.when(F.col("fleet") == 0, F.lit(1)).otherwise(F.col("fleet"))))


def monthly_scorecard(close: DataFrame) -> DataFrame:
    """Rentals, revenue, utilisation and yield per month."""
    m = close.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("handovers").alias("rentals"), F.sum("revenue_local").alias("rev"),
        F.sum("rented").alias("rented"), F.sum("fleet").alias("fleet"))
    return m.select(
        "month", F.col("rentals").cast("bigint").alias("rentals"),
        F.col("rev").cast("decimal(28,0)").alias("revenue_local"),
        pct("rented", "fleet", 1).alias("utilization_pct"),
        dec_ratio("rev", "fleet", 0).alias("yield_local"))


def scorecard_capacity(occupancy: DataFrame, as_of: dt.date, lookback: int = 30) -> DataFrame:
    """Utilisation, zero-availability days and days under 70 %, with lights."""
    o = occupancy.where(F.col("day").between(F.lit(as_of - dt.timedelta(days=lookback)), F.lit(as_of)))
    a = o.agg(F.count(F.lit(1)).alias("n"), F.sum("rented").alias("r"), F.sum("fleet").alias("f"),
              F.count_if(F.col("net_available") == 0).alias("z"),
              F.count_if(F.col("occupancy_pct") < 70).alias("u"))
    util = pct("r", "f", 1)
    scale = lambda c: F.round(F.try_divide(F.col(c).cast("double") * 30.0, F.col("n").cast("double")), 1)
    rows = [
        ("UTILIZATION", util, ("band", 80, 88, 70, 92)),
        ("ZERO_AVAILABILITY", scale("z"), ("lower", 4, 7)),
        ("UNDER_70", scale("u"), ("lower", 6, 10)),
    ]
    return _kpi_rows(a, rows)


def _kpi_rows(agg: DataFrame, rows: list) -> DataFrame:
    """Turn one aggregate row into (kpi, value, light) rows via ``stack``."""
    structs = [F.struct(F.lit(name).alias("kpi"), value.cast("double").alias("value"),
                        (light(value.cast("double"), rule) if rule else F.lit(None).cast("string")).alias("light"))
               for name, value, rule in rows]
    return agg.select(F.explode(F.array(*structs)).alias("k")).select("k.kpi", "k.value", "k.light")


def scorecard_yield(close: DataFrame, as_of: dt.date, lookback: int = 30) -> DataFrame:
    """Revenue per fleet-day, ticket and yield change against a year earlier.

    Both periods are summed in one scan with conditional sums.
    """
    cur_lo, cur_hi = as_of - dt.timedelta(days=lookback), as_of
    pri_lo, pri_hi = cur_lo - dt.timedelta(days=365), cur_hi - dt.timedelta(days=365)
    in_cur = F.col("day").between(F.lit(cur_lo), F.lit(cur_hi))
    in_pri = F.col("day").between(F.lit(pri_lo), F.lit(pri_hi))
    a = close.where(in_cur | in_pri).agg(
        F.sum(F.when(in_cur, F.col("revenue_local"))).alias("rev"),
        F.sum(F.when(in_cur, F.col("fleet"))).alias("fleet"),
        F.sum(F.when(in_cur, F.col("handovers"))).alias("hand"),
        F.sum(F.when(in_pri, F.col("revenue_local"))).alias("prev"),
        F.sum(F.when(in_pri, F.col("fleet"))).alias("pfleet"))
    cur = F.try_divide(F.col("rev").cast("double"), F.col("fleet").cast("double"))
    pri = F.try_divide(F.col("prev").cast("double"), F.col("pfleet").cast("double"))
    change = F.round(F.try_divide(cur, pri) * 100.0 - 100.0, 1)
    rows = [
        ("REVENUE_PER_FLEET_DAY", dec_ratio("rev", "fleet", 0), None),
        ("TICKET", dec_ratio("rev", "hand", 0), None),
        ("YIELD_CHANGE", change, ("higher", 0, -5)),
    ]
    return _kpi_rows(a, rows)


def fleet_current_state(vehicles: DataFrame, branches: DataFrame, vehicle_groups: DataFrame) -> DataFrame:
    """Current fleet snapshot with branch, class level and on-rent/ready/other state."""
    b = F.broadcast(branches.select(F.col("brnc_code").alias("_b"), F.col("brnc_name").alias("branch_name")))
    g = F.broadcast(vehicle_groups.select(F.col("vhgr_crs").alias("_g"), F.col("vhgr_category_level1").alias("class_level1")))
    v = vehicles.join(b, vehicles["brnc_code"] == b["_b"], "left")
    v = v.join(g, v["vhcl_group"] == g["_g"], "left")
    state = (F.when(F.col("vhcl_on_rent_flg") == 1, "ON_RENT")
             .when(F.col("vhcl_ready_to_rent_flg") == 1, "READY").otherwise("OTHER"))
    return v.select("vhcl_int_num", "vhcl_plate", "brnc_code", "branch_name", "vhcl_group", "class_level1",
                    state.alias("state"))


def fleet_status(vehicles: DataFrame, vehicle_groups: DataFrame) -> DataFrame:
    """Fleet in service overall, per branch and per class category.

    ``ready_v1`` excludes vehicles on rent, ``ready_v2`` does not; both
    definitions are in use.
    """
    g = F.broadcast(vehicle_groups.select(F.col("vhgr_crs").alias("_g"), F.col("vhgr_category_level1").alias("category")))
    v = vehicles.where(F.col("vhcl_grounded_date").isNull())
    v = v.join(g, v["vhcl_group"] == g["_g"], "left").select(
        F.col("brnc_code").cast("string").alias("branch"), "category",
        (F.col("vhcl_on_rent_flg") == 1).alias("on_rent"),
        (F.col("vhcl_ready_to_rent_flg") == 1).alias("ready"))
    on = F.coalesce(F.col("on_rent"), F.lit(False))
    ready = F.coalesce(F.col("ready"), F.lit(False))
    agg = v.groupingSets([[], ["branch"], ["category"]], "branch", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(on).alias("on_rent"),
        F.count_if(ready & ~on).alias("ready_v1"),
        F.count_if(ready).alias("ready_v2"))
    level = F.when(F.col("_gid") == 3, "ALL").when(F.col("_gid") == 1, "BRANCH").otherwise("CATEGORY")
    value = F.when(F.col("_gid") == 1, F.col("branch")).when(F.col("_gid") == 2, F.col("category"))
    return agg.select(level.alias("level"), value.alias("group_value"), "total", "on_rent", "ready_v1", "ready_v2",
                      (F.col("total") - F.col("on_rent") - F.col("ready_v1")).alias("other"),
                      pct("on_rent", "total", 1).alias("utilization_pct"))


def branch_ranking(branches: DataFrame, rentals: DataFrame, rental_charges: DataFrame, vehicles: DataFrame) -> DataFrame:
    """All-time rentals and revenue per branch with current fleet and occupancy.

    Each measure is aggregated before joining, so none multiplies another.
    """
    per_contract = rental_charges.groupBy(F.col("chra_mvnr").alias("rntl_mvnr")).agg(F.sum("chra_value_local").alias("v"))
    r = rentals.select("rntl_mvnr", F.col("brnc_code_handover").alias("brnc_code"))
    rentals_n = r.groupBy("brnc_code").agg(F.count(F.lit(1)).alias("rentals"))
    revenue = r.join(per_contract, "rntl_mvnr").groupBy("brnc_code").agg(F.sum("v").alias("rev"))
    fleet = (vehicles.where(F.col("vhcl_grounded_date").isNull()).groupBy("brnc_code")
             .agg(F.count(F.lit(1)).alias("fleet"), F.count_if(F.col("vhcl_on_rent_flg") == 1).alias("on_rent")))
    b = (branches.select("brnc_code", "brnc_name")
         .join(rentals_n, "brnc_code", "left").join(revenue, "brnc_code", "left").join(fleet, "brnc_code", "left"))
    fl = F.coalesce(F.col("fleet"), F.lit(0)).cast("bigint")
    on = F.coalesce(F.col("on_rent"), F.lit(0)).cast("bigint")
    return b.select("brnc_code", "brnc_name",
                    F.coalesce(F.col("rentals"), F.lit(0)).cast("bigint").alias("rentals"),
                    money(F.coalesce(F.col("rev"), F.lit(0)), 0).alias("revenue_local"),
                    fl.alias("fleet"), on.alias("on_rent"),
                    F.coalesce(pct(on, fl, 1), F.lit(0.0)).alias("occupancy_pct"))


def dominant_vehicle_years(rentals: DataFrame) -> DataFrame:
    """Each (vehicle, handover year) with its most frequent (branch, class).

    Ties go to the smaller branch, then the smaller class, NULLs last.
    Rentals are first counted per (vehicle, year, branch, class); the
    ranking window then runs over those few pre-aggregated rows per
    vehicle-year.
    """
    r = rentals.where(real_vehicle(F.col("vhcl_int_num")))
    counts = r.groupBy("vhcl_int_num", F.year("rntl_handover_date").alias("year"),
                       F.col("brnc_code_handover").alias("brnc_code"), "vhgr_crs").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("vhcl_int_num", "year").orderBy(
        F.desc("n"), F.asc_nulls_last("brnc_code"), F.asc_nulls_last("vhgr_crs"))
    return (counts.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
            .select("vhcl_int_num", "year", "brnc_code", "vhgr_crs"))


def fleet_by_dominant_branch(rentals: DataFrame) -> DataFrame:
    """Vehicles per (year, branch, class) by each vehicle-year's most frequent pair."""
    top = dominant_vehicle_years(rentals)
    return top.groupBy("year", "brnc_code", "vhgr_crs").agg(F.count(F.lit(1)).alias("vehicles"))


def _month_overlap_days(start: Column, end: Column) -> Column:
    """Per-month overlap of [start, end] as array<struct<month, days>>."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    return F.when(start <= end, F.transform(months, lambda m: F.struct(
        m.alias("month"),
        (F.datediff(F.least(F.last_day(m), end), F.greatest(m, start)) + 1).alias("days"))))


def monthly_utilization(rentals: DataFrame, vehicles: DataFrame, as_of: dt.date) -> DataFrame:
    """Rented days per (month, branch, class) over the class's fleet days.

    Rented days and capacity are both month-overlap arithmetic on
    intervals, so no vehicle-day or rental-day rows are produced.
    """
    lim = F.lit(as_of)
    start = F.to_date("rntl_handover_date")
    end = F.least(F.coalesce(return_date(F.col("rntl_return_date")), lim), lim)
    rented = (rentals.select(F.col("brnc_code_handover").alias("brnc_code"), "vhgr_crs",
                             F.explode(_month_overlap_days(start, end)).alias("m"))
              .groupBy(F.col("m.month").alias("month"), "brnc_code", "vhgr_crs")
              .agg(F.sum("m.days").alias("rented_days")))
    vstart = F.to_date("vhcl_first_ci_date")
    vend = F.least(F.coalesce(F.to_date("vhcl_grounded_date"), lim), lim)
    capacity = (vehicles.where(F.col("vhgr_crs").isNotNull())
                .select("vhgr_crs", F.explode(_month_overlap_days(vstart, vend)).alias("m"))
                .groupBy(F.col("m.month").alias("_cm"), F.col("vhgr_crs").alias("_cc"))
                .agg(F.sum("m.days").alias("capacity_days")))
    j = rented.join(capacity, (rented["month"] == capacity["_cm"]) & (rented["vhgr_crs"] == capacity["_cc"]), "left")
    return j.select("month", "brnc_code", "vhgr_crs",
                    F.col("rented_days").cast("bigint").alias("rented_days"),
                    F.col("capacity_days").cast("bigint").alias("capacity_days"),
                    pct("rented_days", "capacity_days").alias("utilization_pct"))


def utilization_matrix(utilization: DataFrame, year: int) -> DataFrame:
    """Branches as rows, months m01..m12 as columns, ratio of sums per cell."""
    u = utilization.where(F.year("month") == year).withColumn("_m", F.month("month"))
    sums = u.groupBy("brnc_code", "_m").agg(F.sum("rented_days").alias("r"), F.sum("capacity_days").alias("c"))
    cells = sums.select("brnc_code", "_m", pct("r", "c").alias("v"))
    piv = cells.groupBy("brnc_code").pivot("_m", list(range(1, 13))).agg(F.first("v"))
    return piv.select("brnc_code", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in range(1, 13)])


def advisor_days(rentals: DataFrame, vehicles: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month and handover advisor: plate-days, contract-days, contracts, plates, net.

    Net revenue is spread evenly over each rental's days (capped at as_of).
    A rental is one row for each month it covers; a plate's days count once
    for an advisor, whichever of the rentals cover them.
    """
    from .rentals import with_vehicle

    r = rentals.where(F.col("rntl_rental_currency_code") == F.lit("USD")).select(
        "rntl_mvnr", "oprt_bed", "vhcl_int_num", "rntl_revenue_rental", "rntl_handover_date", "rntl_return_date")
    r = with_vehicle(r, vehicles).where(F.trim(F.coalesce(F.col("plate"), F.lit(""))) != F.lit(""))
    start = F.to_date("rntl_handover_date")
    end = F.least(F.coalesce(return_date(F.col("rntl_return_date")), F.lit(as_of)), F.lit(as_of))
    r = uncovered(r.select("oprt_bed", "plate", "rntl_revenue_rental", start.alias("first"), end.alias("last")).where("first <= last"),
                  ["plate", "oprt_bed"])
    month = F.col("m.month")
    new_days = F.greatest(F.datediff(F.least(F.last_day(month), F.col("last")), F.greatest(month, F.col("new_first"))) + 1, F.lit(0))
    per_day = (F.col("rntl_revenue_rental").cast("decimal(38,10)") / (F.datediff("last", "first") + 1)).cast("decimal(26,10)")
    months = r.select("*", F.explode(_month_overlap_days(F.col("first"), F.col("last"))).alias("m"))
    return months.groupBy(month.alias("month"), "oprt_bed").agg(
        F.sum(new_days).alias("plate_days"),
        F.sum("m.days").alias("contract_days"),
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("plate").alias("plates"),
        money(F.sum(per_day * F.col("m.days").cast("decimal(5,0)"))).alias("net_usd"))


def vehicle_economics(vehicles: DataFrame, rentals: DataFrame, captures: DataFrame, states: DataFrame, as_of: dt.date) -> DataFrame:
    """Each vehicle's days in fleet and on rent, revenue, incident and transfer costs, workshop days and result per fleet day.

    ``states`` holds one state for each vehicle and day. Every source is added up by vehicle before the join; missing
    amounts count as 0. The dummy vehicle is left out.
    """
    last = F.least(F.coalesce(F.to_date("vhcl_grounded_date"), F.lit(as_of)), F.lit(as_of))
    days = F.greatest(F.coalesce(F.datediff(last, F.to_date("vhcl_first_ci_date")) + 1, F.lit(0)), F.lit(0)).cast("bigint")
    real = real_vehicle(F.col("vhcl_int_num"))
    cost = lambda kind, column: F.sum(F.when(F.col("kind") == kind, F.col(column)))
    sums = (rentals.where(real).groupBy("vhcl_int_num").agg(F.sum("rntl_rental_days").alias("rented_days"), F.sum("rntl_revenue_local_currency").alias("revenue_local")),
            captures.where(real & F.col("kind").isin("INCIDENTS", "TRANSFERS")).groupBy("vhcl_int_num").agg(
                cost("INCIDENTS", "inci_estimated_cost").alias("incident_cost"), cost("TRANSFERS", "tras_cost").alias("transfer_cost")),
            states.where(F.col("estado").isin("MANTENIMIENTO", "TALLER")).groupBy("vhcl_int_num").agg(F.count("*").alias("workshop_days")))
    rows = vehicles.where(real).select("vhcl_int_num", days.alias("fleet_days"))
    for part in sums:
        rows = rows.join(part, "vhcl_int_num", "left")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c)
    rows = rows.select("vhcl_int_num", "fleet_days", F.coalesce("rented_days", F.lit(0)).cast("bigint").alias("rented_days"), amount("revenue_local"),
                       amount("incident_cost"), amount("transfer_cost"), F.coalesce("workshop_days", F.lit(0)).cast("bigint").alias("workshop_days"))
    result = (F.col("revenue_local") - F.col("incident_cost") - F.col("transfer_cost")).cast("decimal(18,2)")
    return rows.select("*", result.alias("result_local"), dec_ratio(result, "fleet_days").cast("decimal(18,2)").alias("result_per_day"))
