"""Snapshots, increments, upserts, conformance, the refresh gate and the feed stream."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from fleetledger.plans import jobs
from fleetledger.sources import ingest, store

from .frames import CHARGE_COLS, D, charge, ts

SRC = "k bigint, v string, mndt_code int, sys_upd_datm timestamp_ntz"
FEED = "rsrv_resn bigint, rsrv_last_urs_rs_datm timestamp_ntz, rsrv_status string"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="fleetledger-test-")


def test_snapshot_filters_tenant_and_stays_typed_when_empty(spark):
    src = spark.createDataFrame([(1, "a", 57, None), (2, "b", 99, None), (3, "c", None, None)], SRC)
    snap = ingest.load_snapshot(src, "x", 57, dt.datetime(2026, 11, 1))
    assert [r.k for r in snap.collect()] == [1] and "_loaded_at" in snap.columns
    empty = ingest.load_snapshot(src, "x", 1, dt.datetime(2026, 11, 1))
    assert empty.count() == 0 and empty.schema["_source_table"].dataType == T.StringType()


def test_increment_is_strictly_above_the_mark(spark):
    mark = ts("2026-10-01 00:00:00")
    src = spark.createDataFrame([(1, "a", 57, mark), (2, "b", 57, mark + dt.timedelta(minutes=15)),
                                 (3, "c", 57, None), (4, "d", 57, mark - dt.timedelta(days=1))], SRC)
    batch = ingest.with_new_mark(ingest.extract_increment(src, "sys_upd_datm", mark, dt.datetime(2026, 11, 1)),
                                 "sys_upd_datm", mark)
    rows = batch.collect()
    assert [r.k for r in rows] == [2] and rows[0].new_mark == mark + dt.timedelta(minutes=15)
    first = ingest.extract_increment(src, "sys_upd_datm", None, dt.datetime(2026, 11, 1))
    assert first.count() == 3


def test_upsert_key_granularity_and_idempotence(spark):
    target = spark.createDataFrame([charge(1, 0, "M", p, "T", 10) for p in (1, 2, 3)], CHARGE_COLS)
    batch = spark.createDataFrame([charge(1, 0, "M", 2, "T", 99)], CHARGE_COLS)
    full_key = ("chra_mvnr", "chra_konr", "chra_inty", "chra_pos", "chra_mser")
    once = ingest.upsert_by_key(target, batch, full_key)
    assert once.count() == 3
    assert ingest.upsert_by_key(target, batch, ("chra_mvnr", "chra_konr")).count() == 1
    twice = ingest.upsert_by_key(once, batch, full_key)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_conform_blank_and_nat_become_null_in_typed_columns(spark):
    batch = spark.createDataFrame([("", "NaT", ""), ("2026-10-01 10:00:00", "x", "NaT")], "a string, b string, c string")
    schema = T.StructType([T.StructField("a", T.TimestampNTZType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.TimestampNTZType()), T.StructField("d", T.IntegerType())])
    out = ingest.conform_schema(batch, schema, {"d": 5}).collect()
    assert out[0].a is None and out[0].b == "NaT" and out[0].c is None and out[0].d == 5
    assert out[1].a == ts("2026-10-01 10:00:00")


def test_refresh_logs_each_table_and_gates_on_failure(spark):
    root = fresh()
    good = spark.createDataFrame([(1, "a", 57, ts("2026-10-30 10:00:00"))], SRC)
    specs = (ingest.TableSpec("good", ("k",), "sys_upd_datm", order=1),
             ingest.TableSpec("bad", ("k",), "missing_column", order=2))
    r = ingest.refresh_tables(spark, {"good": good, "bad": good}, root, specs=specs)
    log = {x.table_name: x for x in r.log.collect()}
    assert log["good"].status == "SUCCESS" and log["good"].watermark_to == "2026-10-30 10:00:00"
    assert log["bad"].status == "ERROR" and not r.ok
    again = ingest.refresh_tables(spark, {"good": good}, root, specs=specs[:1], marks=ingest.stored_marks(spark, root))
    row = again.log.first()
    assert row.status == "EMPTY" and row.watermark_to == "2026-10-30 10:00:00"
    assert store.read_published(spark, root, "good").count() == 1


def _write_feed(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_fx_ingest_keeps_rule_and_defaults_unit(spark):
    recs = spark.createDataFrame([("2023-12-30T00:00:00", "2024-01-01", "3900.1", None),
                                  ("2024-01-02T00:00:00", "2024-01-02", "3901.5", "COP"),
                                  ("2024-01-03", "2024-01-03", "3902", None)],
                                 "vigenciadesde string, vigenciahasta string, valor string, unidad string")
    full = ingest.ingest_fx_rates(recs, None, full=True).orderBy("vigenciadesde").collect()
    assert [r.vigenciadesde for r in full] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    assert full[1].unidad == "COP" and full[0]._source == "external_trm"
    later = ingest.ingest_fx_rates(recs, None, full=False, existing_max=dt.date(2024, 1, 2)).collect()
    assert [r.vigenciadesde for r in later] == [dt.date(2024, 1, 3)]


def test_lines_that_are_no_rate_are_kept_with_their_text(spark, tmp_path):
    # Made-up lines, some of them broken on purpose.
    good = '{"vigenciadesde": "2024-02-01T00:00:00.000", "vigenciahasta": "2024-02-02T00:00:00.000", "valor": "3900.10", "more": 1}'
    later = good.replace("3900.10", "3901.5").replace("}", ', "unidad": "COP"}')
    broken = ['{"vigenciadesde": "2024-02-03", ', '{"vigenciadesde": "soon", "vigenciahasta": "2024-02-05", "valor": "1"}',
              '{"vigenciadesde": "2024-02-04", "vigenciahasta": "2024-02-05", "valor": "much"}', "no json"]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "rates.json").write_text("\n".join([good, *broken[:2], "", *broken[2:], later]))
    root = str(tmp_path / "bronze")
    for _ in range(2):
        rates = jobs.load_rate_records(spark, str(tmp_path / "landed"), root).collect()
        assert [tuple(r) for r in rates] == [(dt.date(2024, 2, 1), dt.date(2024, 2, 2), D("3901.5"), "COP", "external_trm")]
    assert sorted({r.text for r in spark.read.parquet(f"{root}/broken_rate_records").collect()}) == sorted(broken)
