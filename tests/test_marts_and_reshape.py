"""Annual marts, cross-tabs, class codes, the load log and the table list, on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F
from fleetledger.operators import  operations, quality, reshape
from fleetledger.plans import queries
from fleetledger.sources import ingest

from .frames import D, day, ts


def values(row, *names):
    return tuple(row[n] for n in names)


def test_matrix_of_ratios_and_of_sums(spark):
    df = spark.createDataFrame([("a", 1, 1, 4), ("a", 1, 2, 4), ("a", 2, 5, 0), ("b", 3, 9, 9)], "k string, m int, n int, d int")
    got = {r.k: tuple(r)[1:] for r in reshape.metric_matrix(df, ["k"], F.col("m"), [1, 2], "n", "d", prefix="m").collect()}
    assert got == {"a": (37.5, None), "b": (None, None)}
    sums = reshape.metric_matrix(df, ["k"], F.col("m"), [1, 3], "n")
    assert sums.columns == ["k", "c01", "c03"] and {r.k: (r.c01, r.c03) for r in sums.collect()} == {"a": (3, None), "b": (None, 9)}


def test_open_alerts(spark):
    captures = lambda column, *rows: spark.createDataFrame([(day(d), x) for d, x in rows], f"capture_date date, {column}")
    october, may = "2026-10-01", "2026-05-01"
    parts = (captures("inci_status string", (october, "ABIERTO"), (october, "CERRADO"), (october, None), (may, "EN_PROCESO")),
             captures("nove_status string", (october, "escalada"), (october, "RESUELTA")), captures("sopt_sla_breach_flg int", (october, 1), (october, 0), (may, 1)),
             captures("cosf_status string", (may, "PENDIENTE"), (may, "SUBSANADO")))
    assert tuple(operations.open_alerts(*parts).first()) == (2, 1, 2, 1)
    assert tuple(operations.open_alerts(*parts, dt.date(2026, 10, 1), dt.date(2026, 10, 31)).first()) == (1, 1, 1, 1)


def test_table_list_counts_the_tenants_rows(spark):
    own = spark.createDataFrame([(57, 1, ts("2026-01-01 00:00:00")), (57, 1, None), (99, 2, None)], "mndt_code int, rsrv_resn bigint, at timestamp_ntz")
    shared = spark.createDataFrame([("x", day("2026-01-01"))], "name string, since date")
    got = {r.table_name: tuple(r)[1:] for r in quality.table_inventory({"own": own, "shared": shared}, 57).collect()}
    assert got == {"own": (2, 3, 1, "mndt_code, rsrv_resn"), "shared": (1, 2, 1, "")}


def test_load_health_and_last_marks(spark):
    at = lambda hour: ts(f"2026-10-01 {hour:02d}:00:00")
    log = spark.createDataFrame([
        (1, at(1), "a", "FULL", 10, "2026-09-01 00:00:00", "SUCCESS", None, 1.0), (2, at(7), "a", "INCREMENTAL", 0, "2026-09-01 00:00:00", "EMPTY", None, 1.0),
        (3, at(13), "a", "INCREMENTAL", 0, "2025-01-01 00:00:00", "ERROR", "gone", 1.0), (4, at(1), "b", "FULL", 0, None, "EMPTY", None, 1.0)], ingest.LOG_SCHEMA)
    got = {r.table_name: values(r, "last_run", "rows_loaded_total", "last_status", "runs") for r in ingest.load_health(log).collect()}
    assert got == {"a": (at(13), 10, "ERROR", 3), "b": (at(1), 0, "EMPTY", 1)}
    assert {r.table_name: r.watermark for r in ingest.last_watermarks(log).collect()} == {"a": "2026-09-01 00:00:00"}


def test_occupancy_matrix_adds_up_the_daily_close(spark, sf0001):
    sums = {}
    for r in queries.daily_branch_close(spark, sf0001).where("year(day) = 2026").collect():
        rented, fleet = sums.get((r.brnc_code, r.day.month), (0, 0))
        sums[r.brnc_code, r.day.month] = rented + r.rented, fleet + r.fleet
    got = {(r.brnc_code, m): r[f"m{m:02d}"] for r in queries.occupancy_matrix(spark, sf0001).collect() for m in range(1, 13)}
    assert sums and all(got[key] is None if not fleet else abs(got[key] - 100 * rented / fleet) < 0.006 for key, (rented, fleet) in sums.items())


def test_reservation_extras_count_every_revision(spark):
    from fleetledger.operators import billing

    from .frames import RES_CHARGE_COLS, res_charge

    lines = spark.createDataFrame([res_charge(1, 0, "M", 2, "BF", 1), res_charge(1, 1, "M", 1, "T", 2), res_charge(1, 1, "S", 1, "??", 3), res_charge(1, 1, "S", 3, None, 4)], RES_CHARGE_COLS)
    r = billing.reservation_extras_rollup(lines).first()
    assert (r.codes.split(", ")[-1], sorted(r.codes.split(", ")), r.total_local) == ("BF", ["??", "BF", "T"], D(40000)) and "OTROS" in r.categories


def test_wide_contracts_name_partner_and_agency(spark, sf001):
    parties = {(r.party_kind, r.party_id): r for r in spark.read.parquet(f"{sf001}/parties.parquet").collect()}
    rows = queries.rentals_full(spark, sf001).select("rntl_mvnr", "cstm_kdnr", "agnc_age_agency1", "partner_name", "is_business_customer", "agency_name").collect()
    for r in rows:
        partner, agency = parties.get(("PARTNER", r.cstm_kdnr)), parties.get(("AGENCY", r.agnc_age_agency1))
        assert r.is_business_customer == (partner is not None)
        assert r.partner_name == (partner and partner.party_name and partner.party_name.strip())
        assert r.agency_name == (agency and agency.party_subsidiary_name and agency.party_subsidiary_name.strip())
    assert any(r.partner_name for r in rows) and any(r.agency_name for r in rows) and len({r.rntl_mvnr for r in rows}) == len(rows)


def test_few_columns_of_the_ledger_are_read(spark, sf0001):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    scans = [scan.split("]")[0].split(",") for scan in plan(queries.prepaid_split(spark, sf0001)).split("FileScan parquet [")[1:]]
    assert 4 <= len(scans) <= 5 and max(map(len, scans)) <= 8
    assert plan(queries.charge_bucket_summary(spark, sf0001)).count("FileScan parquet") <= 12
