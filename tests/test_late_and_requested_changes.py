"""Late feed rows, requested vehicle states, and daily closes of a period."""

import datetime as dt

from fleetledger.operators import fleet
from fleetledger.plans import jobs, queries
from fleetledger.sources import ingest, store
from fleetledger.sources.tables import Tables

from .frames import day, ts

FEED = "rsrv_resn bigint, rsrv_last_urs_rs_datm timestamp_ntz, rsrv_status string"
STATES = ("id bigint, vhcl_int_num bigint, fecha date, placa string, estado string, nota string, sede_codigo int, "
          "created_by string, created_at timestamp")
REQUESTS = ("change_id bigint, accion string, usuario string, realizado_at timestamp, manual_id bigint, vhcl_int_num bigint, "
            "placa string, desde date, hasta date, estado string, nota string, sede_codigo int")


def test_late_rows_that_a_refresh_misses(spark):
    t = [ts(f"2026-10-0{n} 00:00:00") for n in range(1, 8)]
    stored = spark.createDataFrame([(1, t[0], "Open"), (2, t[4], "Open"), (3, None, "Open"), (4, t[3], "Open")], FEED)
    feed = spark.createDataFrame([(1, t[1], "A"), (1, t[2], "B"), (1, t[2], "B"), (2, t[6], "C"), (3, t[1], "D"), (3, t[5], "E"),
                                  (4, t[3], "F"), (5, t[4], "G"), (6, None, "H")], FEED)
    found = {r.rsrv_resn: tuple(r)[1:] for r in ingest.missed_by_watermark(stored, feed).collect()}
    assert found == {1: ("OUTDATED", t[0], t[2], "B", False), 3: ("OUTDATED", None, t[1], "D", True), 5: ("MISSING", None, t[4], "G", False)}
    assert ingest.missed_by_watermark(stored.where("false"), feed).count() == 0


def test_scheduled_refresh_takes_reservations_from_the_feed(spark, sf0001, tmp_path):
    t, bronze = Tables(spark, sf0001), str(tmp_path / "bronze")
    at = "rsrv_last_urs_rs_datm"
    mark = t.reservations.where("mndt_code = 57").agg({at: "max"}).first()[0]
    newest = {}
    for r in t.reservation_feed.where("mndt_code = 57").collect():
        if r[at] is not None and r[at] > mark:
            newest[r.rsrv_resn] = max(newest.get(r.rsrv_resn, mark), r[at])
    assert newest
    jobs.scheduled_refresh(spark, sf0001, bronze=bronze)
    stored = [(r.rsrv_resn, r[at]) for r in store.read_published(spark, bronze, "reservations").collect() if r.rsrv_resn in newest]
    assert sorted(stored) == sorted(newest.items())


def test_close_of_a_period_equals_the_whole_close_there(spark, sf0001, odd):
    first, last = dt.date(2026, 9, 10), dt.date(2026, 10, 5)
    for folder in (sf0001, odd):
        t = Tables(spark, folder)
        parts = (t.rentals, t.rental_charges, t.vehicles, t.reservations)
        whole = fleet.daily_branch_close(*parts, dt.date(2026, 11, 1)).where(f"day between '{first}' and '{last}'")
        assert sorted(map(str, fleet.daily_branch_close(*parts, last, first).collect())) == sorted(map(str, whole.collect()))


def test_revenue_of_two_periods_adds_up(spark, sf0001):
    def base(*period):
        return {r.brnc_code: r for r in queries.revenue_mix_by_branch(spark, sf0001, *period).collect()}

    cut = dt.date(2025, 6, 30)
    whole, early, late = base(), base(None, cut), base(cut + dt.timedelta(days=1), None)
    column = next(c for c in next(iter(whole.values())).__fields__ if c.startswith("base"))
    for branch, row in whole.items():
        assert row[column] == sum(part[branch][column] for part in (early, late) if branch in part)


def test_a_lasting_store_loads_its_history_once(spark, sf0001):
    runs = {(r.run, r.table_name): r for r in jobs.refresh_history(spark, sf0001).collect()}
    assert len(runs) == 12
    for (run, name), r in runs.items():
        assert r.mode == ("FULL" if run == 1 else "INCREMENTAL") and r.status == ("EMPTY" if r.rows_loaded == 0 else "SUCCESS")
        assert run < 3 or r.rows_loaded == 0
        assert run == 1 or r.rows_stored >= runs[1, name].rows_stored
