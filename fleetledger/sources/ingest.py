"""Bronze ingestion: full snapshots, watermark increments and keyed upserts.

Every step is a DataFrame transformation; only watermarks (one value per
table) and run-log rows reach the driver. Filters on the tenant and the
watermark are applied before any cast so they push down into the scan.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import FIRST_EXTRACT_LOOKBACK_DAYS, FX_FULL_SINCE, TENANT
from . import store


@dataclass(frozen=True)
class TableSpec:
    """How one source table is mirrored."""

    name: str
    keys: tuple[str, ...] = ()
    watermark: str | None = None
    tenant_filtered: bool = True
    mode: str = "incremental"
    order: int = 0
    extra: dict = field(default_factory=dict)


# The watermarked source tables and their keys.
INCREMENTAL_SPECS = (
    TableSpec("rentals", ("rntl_mvnr",), "sys_upd_datm", order=1),
    TableSpec("reservations", ("rsrv_resn",), "rsrv_last_urs_rs_datm", order=2),
    TableSpec("rental_charges", ("chra_mvnr", "chra_konr", "chra_inty", "chra_pos", "chra_mser"), "sys_upd_datm", order=3),
    TableSpec("reservation_charges", ("chrs_resn", "chrs_konr", "chrs_inty", "chrs_pos"), "sys_upd_datm", order=4),
)
# Small dimensions copied in full on every run.
FULL_SPECS = (
    TableSpec("branches", ("brnc_code",), mode="full"),
    TableSpec("vehicle_groups", ("vhgr_crs",), mode="full"),
    TableSpec("advisors", ("codigo_silver",), tenant_filtered=False, mode="full"),
    TableSpec("vehicles", ("vhcl_int_num",), mode="full"),
    TableSpec("parties", ("party_id",), mode="full"),
    TableSpec("rate_plans", ("rate_id",), mode="full"),
)

LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_datm", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("watermark_to", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_detail", T.StringType()),
    T.StructField("duration_sec", T.DoubleType()),
])


def wall_time(value: dt.datetime | None) -> Column:
    """A time as it reads, whatever time zone the driver's host has."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def with_tenant(df: DataFrame, tenant: int | None) -> DataFrame:
    if tenant is None or "mndt_code" not in df.columns:
        return df
    return df.where(F.col("mndt_code") == F.lit(tenant))


def load_snapshot(source: DataFrame, source_name: str, tenant: int | None, loaded_at: dt.datetime) -> DataFrame:
    """Full copy of a source for one tenant, with two lineage columns.

    An empty source or tenant still yields a typed, empty table.
    """
    return with_tenant(source, tenant).withColumns({
        "_loaded_at": F.lit(loaded_at).cast("timestamp"),
        "_source_table": F.lit(source_name),
    })


def extract_increment(source: DataFrame, watermark: str, mark: dt.datetime | None, as_of: dt.datetime,
                      tenant: int | None = TENANT) -> DataFrame:
    """Rows whose watermark is strictly above the last mark.

    Without a mark the extract looks back a year from ``as_of``. Rows at
    the mark, NULL watermarks and late rows below it are not read.
    """
    floor = mark if mark is not None else as_of - dt.timedelta(days=FIRST_EXTRACT_LOOKBACK_DAYS)
    return with_tenant(source, tenant).where(F.col(watermark) > wall_time(floor))


def missed_by_watermark(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Reservations with a newer version in the feed that lies at or below the stored table's mark.

    A refresh never reads such rows. ``repaired`` tells whether a version above the mark brings the
    reservation up to date anyway. Versions are combined per key before the join, so repeated rows don't matter.
    """
    at = F.col("rsrv_last_urs_rs_datm")
    late = at <= stored.select(F.max("rsrv_last_urs_rs_datm")).scalar()
    newest = (feed.select("rsrv_resn", at, "rsrv_status", late.alias("late")).groupBy("rsrv_resn")
              .agg(F.max(F.when(F.col("late"), at)).alias("late_datm"), F.max_by("rsrv_status", F.when(F.col("late"), at)).alias("late_status"),
                   F.coalesce(F.bool_or(~F.col("late")), F.lit(False)).alias("repaired"))
              .where("late_datm is not null"))
    known = stored.groupBy("rsrv_resn").agg(F.max(at).alias("stored_datm"), F.lit(True).alias("known"))
    return (newest.join(known, "rsrv_resn", "left").where("known is null or stored_datm is null or late_datm > stored_datm")
            .select("rsrv_resn", F.when(F.col("known"), "OUTDATED").otherwise("MISSING").alias("problem"), "stored_datm", "late_datm", "late_status", "repaired"))


def with_new_mark(batch: DataFrame, watermark: str, old_mark: dt.datetime | None) -> DataFrame:
    """Add the batch's largest watermark on every row (a scalar subquery)."""
    new = batch.select(F.max(watermark)).scalar()
    return batch.withColumn("new_mark", F.coalesce(new, wall_time(old_mark)))


def conform_schema(batch: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Cast a batch to the target's types in one projection.

    ``''`` and ``'NaT'`` become NULL in non-text columns; columns missing
    from the batch are added with their default (or NULL). Bad casts fail,
    as a load should.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            c = F.col(f.name)
            src_type = batch.schema[f.name].dataType
            if isinstance(src_type, T.StringType) and not isinstance(f.dataType, T.StringType):
                c = F.when(~c.isin("", "NaT"), c)
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def upsert_by_key(target: DataFrame | None, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Delete target rows whose key is in the batch, then add the whole batch.

    The batch is not deduplicated. NULL keys never match. Without keys the
    batch is appended; without a target the batch is the table.
    """
    if target is None:
        return batch
    if not keys:
        return target.unionByName(batch)
    matched = batch.select(*keys)
    return target.join(matched, list(keys), "left_anti").unionByName(batch.select(*target.columns))


def snapshot_differences(stored: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Rows by which a snapshot differs from the stored table: INSERTED, DELETED, or UPDATED with the names of the changed columns.

    Null equals null, and text compares exactly. Keys are unique in both tables.
    """
    old, new = (df.select(F.col(key).alias(f"{side}_key"), F.struct(*df.columns).alias(side)) for df, side in ((stored, "old"), (snapshot.select(stored.columns), "new")))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(stored.columns)]), lambda c: c.isNotNull())
    kind = F.when(F.col("old_key").isNull(), "INSERTED").when(F.col("new_key").isNull(), "DELETED").when(F.size(changed) > 0, "UPDATED")
    return both.select(F.coalesce("old_key", "new_key").alias(key), kind.alias("change"), F.when(kind == "UPDATED", F.array_join(changed, ", ")).alias("changed_columns")).where(
        "change is not null")


def log_row(spark: SparkSession, table: str, mode: str, rows: int, mark: str | None, status: str,
            error: str | None, seconds: float, run_at: dt.datetime) -> DataFrame:
    run_id = int(time.time() * 1e6)
    return spark.createDataFrame([(run_id, run_at, table, mode, rows, mark, status, error, seconds)], LOG_SCHEMA)


def last_watermarks(log: DataFrame) -> DataFrame:
    """Per table, the latest non-NULL mark of a successful or empty run."""
    ok = log.where(F.col("status").isin("SUCCESS", "EMPTY") & F.col("watermark_to").isNotNull())
    return ok.groupBy("table_name").agg(F.max_by("watermark_to", "id").alias("watermark"))


def load_health(log: DataFrame) -> DataFrame:
    """Per table: last run, total rows ever loaded and the latest run's status."""
    return log.groupBy("table_name").agg(
        F.max("run_datm").alias("last_run"), F.sum("rows_loaded").alias("rows_loaded_total"),
        F.max_by("status", "id").alias("last_status"), F.count(F.lit(1)).alias("runs"))


def _format_mark(value) -> str | None:
    """A mark as text, with part seconds only where it has some."""
    return None if value is None else value.isoformat(sep=" ")


def _parse_mark(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


@dataclass
class RefreshResult:
    """This run's log, the tables that failed, and the rows that each increment brought; a full load isn't among them."""

    log: DataFrame
    failed: tuple[str, ...]
    increments: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed


def _load_table(spark: SparkSession, source: DataFrame, bronze_root: str, spec: TableSpec, mark: dt.datetime | None, as_of: dt.datetime,
                tenant: int | None, full: bool) -> tuple[Row, DataFrame | None]:
    """Bring one table up to date; returns the count and greatest watermark of the rows loaded, and the increment if it was one."""
    batch = with_tenant(source, tenant) if full else extract_increment(source, spec.watermark, mark, as_of, tenant)
    stats = (F.count("*").alias("n"), (F.max(spec.watermark) if spec.watermark else F.lit(None)).cast("timestamp_ntz").alias("mark"))
    target = None if full else store.read_published(spark, bronze_root, spec.name)
    if target is not None:
        folder, rows = store.write_changes(conform_schema(batch, target.schema), bronze_root, spec.name)
        loaded = rows.agg(*stats).first()
        if loaded.n:
            store.add_changes(spark, bronze_root, spec.name, folder)
            store.compact(spark, bronze_root, spec.name, least=store.MOST_CHANGES)
        return loaded, rows
    loaded = batch.agg(*stats).first()
    if spec.watermark is None:
        store.publish(spark, batch, bronze_root, spec.name)
    elif full or loaded.n:
        store.publish_keyed(spark, batch, bronze_root, spec.name, spec.keys, as_loaded=True)
    return loaded, None


def refresh_tables(spark: SparkSession, sources: dict[str, DataFrame], bronze_root: str,
                   specs=INCREMENTAL_SPECS, marks: dict[str, dt.datetime | None] | None = None,
                   as_of: dt.datetime = dt.datetime(2026, 11, 1), tenant: int = TENANT,
                   force_full: tuple[str, ...] = ()) -> RefreshResult:
    """Refresh watermarked tables into bronze and return this run's log.

    For each table: extract above its mark, conform to the stored types,
    store the rows as changes by key, publish them, and only then log the
    new mark. Nothing else of the table is read or written; now and then the
    changes are folded into the key ranges they touch. A failing table is
    logged as ERROR with its mark unchanged and the others still run;
    ``RefreshResult.ok`` gates the model build. Tables named in
    ``force_full`` are reloaded completely instead.
    """
    marks = dict(marks or {})
    rows, failed, increments = [], [], {}
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for spec in sorted(specs, key=lambda s: s.order):
        started = time.time()
        full, mark = spec.name in force_full, marks.get(spec.name)
        mode = "FULL" if full else "INCREMENTAL"
        try:
            loaded, increment = _load_table(spark, sources[spec.name], bronze_root, spec, mark, as_of, tenant if spec.tenant_filtered else None, full)
            if increment is not None:
                increments[spec.name] = increment
            rows.append((spec.name, mode, loaded.n, _format_mark(loaded.mark if loaded.n else mark), "SUCCESS" if loaded.n else "EMPTY", None,
                         time.time() - started))
        except Exception as exc:
            failed.append(spec.name)
            rows.append((spec.name, mode, 0, _format_mark(mark), "ERROR", str(exc), time.time() - started))
    base_id = int(time.time() * 1e6)
    log = spark.createDataFrame([(base_id + i, run_at, *r) for i, r in enumerate(rows)], LOG_SCHEMA)
    store.append(log, bronze_root, "_extraction_log")
    return RefreshResult(log, tuple(failed), increments)


def stored_marks(spark: SparkSession, bronze_root: str) -> dict[str, dt.datetime | None]:
    """Marks stored by earlier runs (one small row per table)."""
    log = store.read_if_present(spark, f"{bronze_root.rstrip('/')}/_extraction_log")
    if log is None:
        return {}
    return {r["table_name"]: _parse_mark(r["watermark"]) for r in last_watermarks(log).collect()}


# --- exchange rates -------------------------------------------------------

LANDED_RATE_SCHEMA = T.StructType([
    T.StructField("vigenciadesde", T.StringType()),
    T.StructField("vigenciahasta", T.StringType()),
    T.StructField("valor", T.StringType()),
    T.StructField("unidad", T.StringType()),
])


def read_landed_rates(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed rate records, one JSON object a line, read with a declared schema and never inferred.

    Returns the records and, apart from them, the ``text`` of every line that is no record: it isn't JSON, or its validity
    or value can't be read. A blank line is nothing.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    lines = lines.select(F.col("value").alias("text"), F.from_json("value", LANDED_RATE_SCHEMA).alias("record"))
    typed = type_rate_records(lines.select("text", "record.*"), "text")
    whole = F.col("vigenciadesde").isNotNull() & F.col("vigenciahasta").isNotNull() & F.col("valor").isNotNull()
    return typed.where(whole).drop("text"), typed.where(~whole).select("text")


def type_rate_records(records: DataFrame, *keep: str) -> DataFrame:
    """Dates are the first ten characters; the unit defaults to COP. What can't be read becomes null."""
    return records.select(
        *keep, F.substring(F.col("vigenciadesde").cast("string"), 1, 10).try_cast("date").alias("vigenciadesde"),
        F.substring(F.col("vigenciahasta").cast("string"), 1, 10).try_cast("date").alias("vigenciahasta"),
        F.col("valor").try_cast("decimal(14,4)").alias("valor"),
        F.coalesce(F.col("unidad"), F.lit("COP")).alias("unidad"))


def ingest_fx_rates(records: DataFrame, existing: DataFrame | None, full: bool = True,
                    existing_max: dt.date | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed rate records kept by the ingest rule and upserted on valid-from.

    Full or first runs keep records since 2024-01-01; later runs keep
    those after the latest stored valid-from. A repeated valid-from keeps
    the later-landed record.
    """
    typed = type_rate_records(records).withColumn("_landed", F.monotonically_increasing_id())
    since = F.col("vigenciadesde") >= F.lit(FX_FULL_SINCE)
    keep = since if (full or existing_max is None) else F.col("vigenciadesde") > F.lit(existing_max)
    kept = typed.where(keep)
    latest = kept.groupBy("vigenciadesde").agg(F.max_by(F.struct("vigenciahasta", "valor", "unidad"), "_landed").alias("r"))
    batch = latest.select("vigenciadesde", "r.vigenciahasta", "r.valor", "r.unidad",
                          F.lit("external_trm").alias("_source"),
                          (F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()).alias("_loaded_at"))
    return upsert_by_key(existing, batch, ("vigenciadesde",))
