"""Daily close, utilisation, advisor days, scorecards and demand shares."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fleetledger.operators import fleet
from fleetledger.operators.intervals import covered_by_day, uncovered

from .frames import CHARGE_COLS, RENTAL_COLS, D, charge, day, rental, ts

VEH = ("vhcl_int_num bigint, vhcl_plate string, vhgr_crs string, vhcl_first_ci_date timestamp_ntz, "
       "vhcl_grounded_date timestamp_ntz, brnc_code int, vhcl_on_rent_flg int, vhcl_ready_to_rent_flg int, "
       "vhmd_brand_name string, vhmd_generic_model string, vhcl_group string")
RES = ("rsrv_resn bigint, rsrv_status string, rsrv_status_extended string, rsrv_handover_date timestamp_ntz, "
       "rsrv_return_date timestamp_ntz, brnc_code_handover int, vhgr_crs string")
AS_OF = dt.date(2026, 11, 1)


def vehicle(num, branch=11, cls="EDMR", ci="2026-01-01 00:00:00", grounded=None, plate="ABC123", on_rent=0, ready=1):
    return (num, plate, cls, ts(ci), ts(grounded) if grounded else None, branch, on_rent, ready, "Kia", "Rio", cls)


def test_daily_close_sums_every_revision_and_counts_vehicles_at_current_branch(spark):
    rentals = spark.createDataFrame([rental(1, vehicle=100, handover="2026-10-10 09:00:00", ret="2026-10-11 09:00:00",
                                            branch=12)], RENTAL_COLS)
    lines = spark.createDataFrame([charge(1, 0, "M", 1, "T", 0, local=100), charge(1, 1, "M", 1, "T", 0, local=120)],
                                  CHARGE_COLS)
    vehicles = spark.createDataFrame([vehicle(100, branch=11), vehicle(101, branch=11, grounded="2026-10-10 00:00:00")], VEH)
    res = spark.createDataFrame([], RES)
    close = {(r.brnc_code, r.day): r for r in fleet.daily_branch_close(rentals, lines, vehicles, res, AS_OF).collect()}
    h = close[(12, day("2026-10-10"))]
    assert h.handovers == 1 and h.revenue_local == D(220) and h.fleet == 0
    on_rent = close[(11, day("2026-10-10"))]
    assert on_rent.rented == 1 and on_rent.fleet == 1 and on_rent.available == 0
    assert close[(12, day("2026-10-11"))].returns == 1


def test_open_reservations_reduce_net_availability(spark):
    rentals = spark.createDataFrame([], RENTAL_COLS)
    lines = spark.createDataFrame([], CHARGE_COLS)
    vehicles = spark.createDataFrame([vehicle(100), vehicle(101)], VEH)
    res = spark.createDataFrame([(1, "Open", "Confirmed", ts("2026-10-20 00:00:00"), ts("2026-10-21 00:00:00"), 11, "EDMR"),
                                 (2, "Open", "Confirmed", ts("2026-10-22 00:00:00"), ts("2026-10-21 00:00:00"), 11, "EDMR")],
                                RES)
    close = fleet.daily_branch_close(rentals, lines, vehicles, res, AS_OF).collect()
    assert sorted((r.day, r.fleet, r.open_reservations, r.net_available) for r in close) == [
        (day("2026-10-20"), 2, 1, 1), (day("2026-10-21"), 2, 1, 1)]


def test_capacity_scorecard_worked_example(spark):
    # Three vehicles rented 4, 2 and 0 of 4 days give 50 % utilisation.
    occ = spark.createDataFrame([(day(f"2026-10-{d:02d}"), 3, r, 0, 3 - r, 3 - r, 100.0 * r / 3)
                                 for d, r in ((28, 2), (29, 2), (30, 1), (31, 1))],
                                "day date, fleet bigint, rented bigint, pending bigint, available bigint, "
                                "net_available bigint, occupancy_pct double")
    out = {r.kpi: (r.value, r.light) for r in fleet.scorecard_capacity(occ, AS_OF).collect()}
    assert out["UTILIZATION"] == (50.0, "red")


def test_advisor_days_spread_net_over_months(spark):
    rentals = spark.createDataFrame([rental(1, vehicle=100, revenue=400, handover="2026-01-30 09:00:00",
                                            ret="2026-02-02 09:00:00", advisor=7)], RENTAL_COLS)
    vehicles = spark.createDataFrame([vehicle(100)], VEH)
    out = {r.month: r for r in fleet.advisor_days(rentals, vehicles, AS_OF).collect()}
    assert out[day("2026-01-01")].contract_days == 2 and out[day("2026-01-01")].net_usd == D(200)
    assert out[day("2026-02-01")].contract_days == 2 and out[day("2026-02-01")].net_usd == D(200)


def test_monthly_utilization_counts_class_capacity_in_all_branches(spark):
    rentals = spark.createDataFrame([rental(1, vehicle=100, handover="2026-10-01 09:00:00",
                                            ret="2026-10-10 09:00:00")], RENTAL_COLS)
    rentals = rentals.withColumn("vhgr_crs", F.lit("EDMR"))
    vehicles = spark.createDataFrame([vehicle(100, branch=11, ci="2026-10-01 00:00:00"),
                                      vehicle(101, branch=12, ci="2026-10-17 00:00:00")], VEH)
    r = fleet.monthly_utilization(rentals, vehicles, AS_OF).first()
    assert (r.rented_days, r.capacity_days, r.utilization_pct) == (10, 31 + 15, round(1000 / 46, 2))


def test_days_of_intervals_against_a_row_for_each_day(spark):
    rng = random.Random(5)
    start = day("2026-01-01")
    rows = [(rng.choice([1, 2, 3, None]), start + dt.timedelta(days=a), start + dt.timedelta(days=a + rng.choice([-1, 0, 0, 3, 9])))
            for a in (rng.randrange(60) for _ in range(80))] + [(1, None, start), (2, start, None)]
    df = spark.createDataFrame(rows, "k int, first date, last date")
    expected = Counter((k, a + dt.timedelta(days=i)) for k, a, b in rows if a and b for i in range((b - a).days + 1))
    assert {(r.k, r.day): r.n for r in covered_by_day(df, "k").collect()} == expected
    once = uncovered(df.where("first <= last"), ["k"]).select("k", "new_first", "last").withColumnRenamed("new_first", "first")
    assert {(r.k, r.day): r.n for r in covered_by_day(once, "k").collect()} == dict.fromkeys(expected, 1)
    assert covered_by_day(df.limit(0), "k").count() == 0
