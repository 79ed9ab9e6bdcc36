"""Forecast, vehicles for reservations, combinations of extras and differences to a snapshot, against plain versions."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from fleetledger.operators import billing, planning
from fleetledger.plans import jobs, queries
from fleetledger.sources import ingest, store
from fleetledger.sources.tables import Tables
AS_OF = dt.datetime(2026, 11, 1)
RESERVATIONS = ("rsrv_resn bigint, rsrv_status string, rsrv_handover_datm timestamp_ntz, rsrv_return_datm timestamp_ntz, brnc_code_handover int, vhgr_crs string")
VEHICLES = ("vhcl_int_num bigint, brnc_code int, vhcl_group string, vhcl_on_rent_flg int, vhcl_return_date timestamp_ntz, vhcl_grounded_date timestamp_ntz")


def assigned(reservations, vehicles):
    """Serve all reservations in one row; returns their vehicles and each vehicle's periods."""
    fleet = {v[0]: v for v in vehicles if v[5] is None}
    busy = {n: [(dt.datetime.min, v[4] or dt.datetime.max)] if v[3] == 1 else [] for n, v in fleet.items()}
    given = {}
    for r in sorted((r for r in reservations if r[1] == "Open" and r[2] and r[2] >= AS_OF), key=lambda r: (r[2], r[0])):
        free = [n for n, v in fleet.items() if v[1] is not None and v[1] == r[4] and v[2] is not None and v[2] == r[5] and all(end <= r[2] for _, end in busy[n])]
        given[r[0]] = min(free, default=None)
        if free:
            busy[min(free)].append((r[2], r[3] or dt.datetime.max))
    return given, busy, fleet


def moved(reservations, given, busy, fleet):
    out = {}
    for r in sorted((r for r in reservations if r[0] in given and given[r[0]] is None and r[4] is not None and r[5] is not None), key=lambda r: (r[2], r[0])):
        end = r[3] or dt.datetime.max
        free = [n for n, v in fleet.items() if v[1] is not None and v[1] != r[4] and v[2] == r[5] and all(end <= a or b <= r[2] for a, b in busy[n])]
        out[r[0]] = min(free, default=None)
        if free:
            busy[min(free)].append((r[2], end))
    return out


def test_reservations_get_vehicles_in_order_of_pick_up(spark):
    rng = random.Random(8)
    hour = lambda h: AS_OF + dt.timedelta(hours=h)
    reservations = []
    for i in range(400):
        start = rng.randrange(-20, 400)
        reservations.append((i, rng.choice(["Open"] * 5 + ["Processed", None]), hour(start), rng.choice([hour(start + rng.randrange(90)), hour(start + 5), None]),
                             rng.choice([11, 12, 13, None]), rng.choice(["A", "B", None])))
    vehicles = [(n, rng.choice([11, 12, 13, None]), rng.choice(["A", "B", None]), rng.choice([0, 1, None]), rng.choice([hour(30), hour(-5), None]),
                 rng.choice([None, None, None, hour(-100)])) for n in range(60)]
    booked, fleet = spark.createDataFrame(reservations, RESERVATIONS), spark.createDataFrame(vehicles, VEHICLES)
    given, busy, known = assigned(reservations, vehicles)
    found = planning.reservation_assignment(booked, fleet, AS_OF)
    rows = found.collect()
    assert {r.rsrv_resn: r.vhcl_int_num for r in rows} == given and all(r.at_risk == (r.vhcl_int_num is None) for r in rows)
    lent = planning.fleet_rebalancing(booked, fleet, found, AS_OF).collect()
    expected = moved(reservations, given, busy, known)
    assert {r.rsrv_resn: r.vhcl_int_num for r in lent} == expected and any(expected.values())
    assert all(r.from_branch == (known[r.vhcl_int_num][1] if r.vhcl_int_num is not None else None) for r in lent)


def test_combinations_of_extras(spark):
    rng = random.Random(6)
    codes = ["BF", "LD", "SL", "Y", "AD", "CS"]
    baskets = [sorted(c for c in codes if rng.random() < share) for share in (0.1, 0.3, 0.6) for _ in range(80)]
    lines = [(i, c) for i, basket in enumerate(baskets) for c in [*basket, *basket[:1], "T", "??", None]]
    found = billing.extras_baskets(spark.createDataFrame(lines, "chra_mvnr bigint, chra_chco string"))
    kept = [b for b in baskets if b]
    assert sorted(r.codes for r in found.collect()) == sorted(kept)
    sets = Counter(s for b in kept for n in range(1, 7) for s in itertools.combinations(b, n))
    expected = {", ".join(s): (len(s), n) for s, n in sets.items() if len(s) > 1 and n >= 10 and 100 * n >= 5 * len(kept)}
    got = billing.extras_combinations(found, 5).collect()
    assert {r.codes: (r.size, r.contracts) for r in got} == expected and len(expected) > 5
    for r in got:
        lift = r.contracts / len(kept)
        for c in r.codes.split(", "):
            lift /= sets[(c,)] / len(kept)
        assert abs(r.lift - lift) < 1e-9 and abs(r.share_pct - 100 * r.contracts / len(kept)) < 1e-9


def test_a_forecast_learns_from_the_past_only(spark, sf001):
    cut = dt.date(2026, 7, 1)
    reservations = spark.read.parquet(f"{sf001}/reservations.parquet")
    whole = {tuple(r)[:3]: r for r in queries.demand_forecast(spark, sf001).collect()}
    past = {tuple(r)[:3]: r for r in planning.demand_forecast(reservations.where(F.to_date("rsrv_handover_date") < F.lit(cut)), cut).collect()}
    assert {k: r.forecast for k, r in whole.items()} == {k: r.forecast for k, r in past.items()} and all(r.actual == 0 for r in past.values())
    assert len({k[0] for k in whole}) == 3 and all(r.forecast >= 0 for r in whole.values())
    error = lambda column: sum(abs(r[column] - r.actual) for r in whole.values())
    assert error("forecast") < error("last_year")
    assert planning.demand_forecast(reservations.limit(0), cut).count() == 0


def test_differences_to_a_snapshot(spark, sf0001, tmp_path):
    schema = "k bigint, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 1), (3, "x", 1), (4, None, None)], schema)
    new = spark.createDataFrame([(1, "X", 2), (2, "y", 1), (4, None, None), (5, "n", 1)], schema)
    got = {tuple(r) for r in ingest.snapshot_differences(old, new, "k").collect()}
    assert got == {(1, "UPDATED", "a, b"), (2, "UPDATED", "a"), (3, "DELETED", None), (5, "INSERTED", None)}

    root = str(tmp_path)
    counts = Counter(r.change for r in jobs.source_diff_refresh(spark, sf0001, root).collect())
    stored = store.read_published(spark, root, "reservations")
    assert stored.count() == Tables(spark, sf0001).reservations.count() + counts["INSERTED"] - counts["DELETED"]
    assert counts["DELETED"] and stored.where("rsrv_status = 'Offer'").count() == 0
    assert jobs.source_diff_refresh(spark, sf0001, root).count() == 0
