"""Ingestion and export jobs over one folder of landed source tables.

Each job writes into a fresh folder under the cluster's checkpoint
folder (``spark.checkpoint.dir``) and returns what it wrote, read back,
so the caller sees exactly the published result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AS_OF, TENANT
from ..functions.ranking import top_k
from ..operators import availability, billing, planning
from ..operators import invoices as inv
from ..operators import quality
from ..session import scratch_dir
from ..sources import ingest, store
from ..sources.export import export_report
from ..sources.tables import SOURCE_TABLES, Tables
from ..streaming import reservations as stream

AS_OF_TS = dt.datetime.combine(AS_OF, dt.time())


def rentals_snapshot_load(spark: SparkSession, data_dir: str, tenant: int = TENANT,
                          loaded_at: dt.datetime = AS_OF_TS) -> DataFrame:
    """Full load of the tenant's rentals into bronze with lineage columns."""
    root = scratch_dir(spark, "bronze")
    snap = ingest.load_snapshot(Tables(spark, data_dir).rentals, "rentals", tenant, loaded_at)
    path = store.publish(spark, snap, root, "rentals")
    written = spark.read.parquet(path)
    n = written.count()
    store.append(ingest.log_row(spark, "rentals", "FULL", n, None, "SUCCESS" if n else "EMPTY", None, 0.0,
                                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)), root, "_extraction_log")
    return written


def incremental_extract(spark: SparkSession, data_dir: str, mark: dt.datetime | None = None,
                        as_of: dt.datetime = AS_OF_TS, tenant: int = TENANT) -> DataFrame:
    """Rental rows changed since the mark, each carrying the new mark."""
    batch = ingest.extract_increment(Tables(spark, data_dir).rentals, "sys_upd_datm", mark, as_of, tenant)
    return ingest.with_new_mark(batch, "sys_upd_datm", mark)


def reservation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reservation feed applied to bronze reservations by key."""
    t = Tables(spark, data_dir)
    root = scratch_dir(spark, "bronze")
    store.publish_keyed(spark, t.reservations, root, "reservations", ("rsrv_resn",))
    folder, batch = store.write_changes(ingest.conform_schema(t.reservation_feed, t.reservations.schema), root, "reservations")
    store.add_changes(spark, root, "reservations", folder)
    store.append(ingest.log_row(spark, "reservations", "UPSERT", batch.count(), None, "SUCCESS", None, 0.0,
                                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)), root, "_extraction_log")
    return store.read_published(spark, root, "reservations")


def reservation_stream_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state reservations after streaming the whole landed feed."""
    t = Tables(spark, data_dir)
    root = scratch_dir(spark, "reservation-stream")
    stream.seed_state(spark, t.reservations, root)
    stream.stream_upsert(spark, data_dir, t.reservation_feed.schema, root, f"{root}/_checkpoint",
                         file_glob="reservation_feed.parquet", max_files_per_trigger=max_files_per_trigger)
    return stream.current_state(spark, root)


def _sources(t: Tables) -> dict[str, DataFrame]:
    return {s.name: t[s.name] for s in ingest.INCREMENTAL_SPECS}


def incremental_refresh(spark: SparkSession, data_dir: str, marks: dict | None = None,
                        as_of: dt.datetime = AS_OF_TS, tenant: int = TENANT,
                        force_full: tuple[str, ...] = ()) -> DataFrame:
    """Incremental refresh of the four watermarked tables; the run log."""
    t = Tables(spark, data_dir)
    result = ingest.refresh_tables(spark, _sources(t), scratch_dir(spark, "bronze"), marks=marks, as_of=as_of,
                                   tenant=tenant, force_full=force_full)
    return result.log.select("table_name", "mode", "rows_loaded", "watermark_to", "status", "error_detail",
                             "run_datm", "duration_sec")


def refresh_history(spark: SparkSession, data_dir: str, tenant: int = TENANT, bronze: str | None = None) -> DataFrame:
    """Three refreshes of one lasting store: the full history, the reservations changed by the feed, and nothing new.

    A table that the store lacks is loaded in full, any other from its stored mark. One row per run and table.
    """
    sources = _sources(Tables(spark, data_dir))
    root, runs = bronze or scratch_dir(spark, "bronze"), []
    for run in (1, 2, 3):
        if run == 2:
            sources["reservations"] = reservation_stream_upsert(spark, data_dir)
        absent = tuple(name for name in sources if not store.is_published(spark, root, name))
        log = ingest.refresh_tables(spark, sources, root, marks=ingest.stored_marks(spark, root), tenant=tenant, force_full=absent).log
        for r in log.collect():
            table = store.read_published(spark, root, r.table_name)
            runs.append((run, r.table_name, r.mode, r.rows_loaded, table.count() if table is not None else 0, r.watermark_to, r.status))
    return spark.createDataFrame(runs, "run int, table_name string, mode string, rows_loaded bigint, rows_stored bigint, watermark_to string, status string")


def recent_load_runs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The newest entries of the load log of a lasting store."""
    return top_k(refresh_history(spark, data_dir), [F.desc("run"), F.asc("table_name")], k, "position").select(
        "position", "run", "table_name", "mode", "rows_loaded", "rows_stored", "watermark_to", "status")


def vehicle_state_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved ranges and deletions applied to the vehicle states; the new states are published, rejected requests stored beside them."""
    t = Tables(spark, data_dir)
    root = scratch_dir(spark, "states")
    states, rejected = availability.apply_state_requests(availability.apply_manual_states(t.manual_states), t.change_requests)
    store.publish(spark, rejected, root, "rejected_requests")
    return spark.read.parquet(store.publish(spark, states, root, "manual_states"))


def charge_full_reload(spark: SparkSession, data_dir: str, tenant: int = TENANT) -> DataFrame:
    """Full reload of both charge ledgers, ignoring stored marks; the run log."""
    t = Tables(spark, data_dir)
    specs = [s for s in ingest.INCREMENTAL_SPECS if s.name in ("rental_charges", "reservation_charges")]
    result = ingest.refresh_tables(spark, _sources(t), scratch_dir(spark, "bronze"), specs=specs, tenant=tenant,
                                   force_full=tuple(s.name for s in specs))
    return result.log.select("table_name", "mode", "rows_loaded", "watermark_to", "status")


def load_rate_records(spark: SparkSession, landed: str, bronze: str | None = None, full: bool = True,
                      existing_max: dt.date | None = None) -> DataFrame:
    """Landed exchange-rate records (JSON lines) typed and upserted on valid-from; what is no record is stored beside them with its text."""
    root = bronze or scratch_dir(spark, "bronze")
    records, broken = ingest.read_landed_rates(spark, landed)
    store.append(broken.withColumn("landed_from", F.lit(landed)), root, "broken_rate_records")
    rates = ingest.ingest_fx_rates(records, store.read_published(spark, root, "fx_rates"), full, existing_max)
    return spark.read.parquet(store.publish(spark, rates, root, "fx_rates")).select("vigenciadesde", "vigenciahasta", "valor", "unidad", "_source")


def capture_invoices(spark: SparkSession, drafts: DataFrame, root: str) -> None:
    """Check counter drafts and store them: accepted ones as invoices, the others with their reason.

    A draft that is stored already counts once, so a capture that was cut short can be run again. If another capture adds
    invoices meanwhile, the drafts are checked again, against these too.
    """
    for name, schema in (("invoices", inv.INVOICE), ("rejected_drafts", inv.REJECTED)):
        if not store.is_published(spark, root, name):
            store.publish_keyed(spark, spark.createDataFrame([], schema), root, name, ("invoice_id",))
    while True:
        pointer = store.newest_pointer(spark, root, "invoices")
        invoices, rejected = store.read_published(spark, root, "invoices"), store.read_published(spark, root, "rejected_drafts")
        new = drafts.join(invoices.select("invoice_id").union(rejected.select("invoice_id")), "invoice_id", "left_anti")
        _, checked = store.write_changes(inv.prepare_invoices(new, invoices), root, "checked_drafts")
        accepted, _ = store.write_changes(inv.accepted_invoices(checked), root, "invoices")
        refused, _ = store.write_changes(checked.where("reject_reason is not null"), root, "rejected_drafts")
        try:
            store.add_changes(spark, root, "invoices", accepted, check=store.must_follow(pointer.number))
        except store.Outdated:
            continue
        store.add_changes(spark, root, "rejected_drafts", refused)
        return


def invoice_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter invoice drafts checked and stored; every draft with its base, tax and reject reason, read back."""
    root = scratch_dir(spark, "invoices")
    capture_invoices(spark, inv.drafts_from_invoices(Tables(spark, data_dir).invoices), root)
    accepted = store.read_published(spark, root, "invoices").select(
        "invoice_id", F.col("monto_total").alias("total"), F.col("monto_base").alias("base"), F.col("iva").alias("tax"),
        F.col("prepaid").alias("is_prepaid"), F.lit(None).cast("string").alias("reject_reason"))
    return accepted.union(store.read_published(spark, root, "rejected_drafts").select(accepted.columns))


def extras_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of extras that contracts often contain together."""
    root = scratch_dir(spark, "baskets")
    baskets = billing.extras_baskets(billing.latest_contract_lines(Tables(spark, data_dir).rental_charges))
    return billing.extras_combinations(spark.read.parquet(store.publish(spark, baskets, root, "baskets")))


def reservation_assignment(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """A vehicle for each upcoming reservation, and those at risk of getting none."""
    t = Tables(spark, data_dir)
    return planning.reservation_assignment(t.reservations, t.vehicles, as_of)


def fleet_rebalancing(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """Vehicles that other branches can lend to reservations at risk."""
    t = Tables(spark, data_dir)
    return planning.fleet_rebalancing(t.reservations, t.vehicles, planning.reservation_assignment(t.reservations, t.vehicles, as_of), as_of)


def source_diff_refresh(spark: SparkSession, data_dir: str, bronze: str | None = None) -> DataFrame:
    """Bring the stored reservations in line with a full snapshot of the source; returns every row that differed.

    The snapshot is the state after the whole feed without offers, which the source has purged. Only key ranges with
    differences are written.
    """
    t = Tables(spark, data_dir)
    root = bronze or scratch_dir(spark, "bronze")
    if not store.is_published(spark, root, "reservations"):
        store.publish_keyed(spark, t.reservations, root, "reservations", (stream.KEY,))
    snapshot = reservation_stream_upsert(spark, data_dir).where("rsrv_status is null or rsrv_status <> 'Offer'")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _, found = store.write_changes(ingest.snapshot_differences(store.read_published(spark, root, "reservations"), snapshot, stream.KEY), root, "reservation_differences")
    store.replace_near(spark, snapshot, root, "reservations", found)
    counts = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
    detail = ", ".join(f"{change} {counts.get(change, 0)}" for change in ("INSERTED", "UPDATED", "DELETED"))
    store.append(ingest.log_row(spark, "reservations", "DIFF", sum(counts.values()), None, "SUCCESS" if counts else "EMPTY", detail, 0.0, started), root, "_extraction_log")
    return found


def invoice_duplicates_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duplicate-invoice report written as CSV and read back."""
    report = inv.duplicate_invoices(Tables(spark, data_dir).invoices).select(
        "invoice_id", "rntl_mvnr", "sede_codigo", F.col("monto_total").cast("decimal(18,2)").cast("string").alias("monto_total"),
        "capturado_at", "siblings")
    path = scratch_dir(spark, "export") + "/duplicate_invoices"
    export_report(report, path)
    back = spark.read.option("header", True).schema(
        "invoice_id string, rntl_mvnr string, sede_codigo string, monto_total string, capturado_at string, "
        "siblings string").csv(path)
    return back.select(F.col("invoice_id").cast("bigint"), F.col("rntl_mvnr").cast("bigint"),
                       F.col("sede_codigo").cast("int"), "monto_total", "capturado_at", "siblings")


# --- profiling and quality --------------------------------------------------------

def column_profile(spark: SparkSession, data_dir: str, quick: bool = False) -> DataFrame:
    """Profile of every rentals column."""
    return quality.column_profile(Tables(spark, data_dir).rentals, quick)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-line profile with approximate distinct counts."""
    return quality.approx_column_profile(Tables(spark, data_dir).rental_charges)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values of the low-cardinality rentals columns."""
    return quality.top_values(Tables(spark, data_dir).rentals)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, categorical and watermark candidates of the reservations table."""
    r = Tables(spark, data_dir).reservations
    return quality.column_roles(r, quality.column_profile(r))


def table_inventory(spark: SparkSession, data_dir: str, tenant: int = TENANT) -> DataFrame:
    """Row counts, widths, temporal columns and key candidates of the source tables."""
    t = Tables(spark, data_dir)
    return quality.table_inventory({name: t[name] for name in SOURCE_TABLES}, tenant)


def table_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental table specs checked against the data."""
    t = Tables(spark, data_dir)
    return quality.table_spec_check({s.name: t[s.name] for s in ingest.INCREMENTAL_SPECS}, ingest.INCREMENTAL_SPECS)


def load_health(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    """Load-log summary after a first and a follow-up incremental refresh."""
    t = Tables(spark, data_dir)
    root = scratch_dir(spark, "bronze")
    ingest.refresh_tables(spark, _sources(t), root, as_of=as_of)
    ingest.refresh_tables(spark, _sources(t), root, marks=ingest.stored_marks(spark, root), as_of=as_of)
    log = spark.read.parquet(f"{root}/_extraction_log")
    return ingest.load_health(log)


# --- model -------------------------------------------------------------------------

def silver_build(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild the whole model from the landed tables; one row per published table."""
    from .silver import build_from_landed

    return build_from_landed(spark, data_dir, as_of)


def scheduled_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, bronze: str | None = None,
                      model: str | None = None) -> DataFrame:
    """Refresh the store in ``bronze``, gate and rebuild ``model`` (by default new ones); the refresh log and the published tables."""
    from .silver import scheduled_refresh as run

    return run(spark, data_dir, as_of, bronze=bronze, model=model)
