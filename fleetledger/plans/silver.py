"""The model rebuild and the scheduled refresh job.

``silver_build`` publishes the dimension and fact copies and every derived
mart into a model folder. Each table is a new published version, so a rebuild
is idempotent and readers never see a partial table. Facts are kept by month
(see ``months``), and a refresh rebuilds only the months that its increments
touch. Shared intermediates (the current charge lines, the prepaid split, the
contract summary) are published first and read back, which also cuts their
lineage before the marts that reuse them. Operational tables are never written
here.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AS_OF, TENANT
from ..functions.calendar import build_calendar
from ..functions.charge_types import charge_types
from ..functions.classes import decode_class_columns
from ..operators import availability, billing, demand, fleet, fx, marts, statements
from ..operators import rentals as rnt
from ..session import scratch_dir
from ..sources import ingest, store
from ..sources.tables import Tables
from .months import CONTRACTS, RESERVATIONS, Scope, documents_of, everything, touched
from .published import PublishedTables

# Source tables copied into the model unchanged.
COPIES = ("branches", "vehicle_groups", "advisors", "vehicles", "fx_rates", "parties", "rate_plans")
# Of these, the ones of fixed size whose values the monthly facts hold: a change touches all months.
EVERY_MONTH = ("branches", "vehicle_groups", "parties")
# Keyed tables whose increments tell which months to rebuild.
WATERMARKED = tuple(s.name for s in ingest.INCREMENTAL_SPECS)


def _differs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows that only one of two tables holds."""
    columns = [c for c in a.columns if not c.startswith("_")]
    a, b = a.select(columns), b.select(columns)
    return a.exceptAll(b).union(b.exceptAll(a))


def _scopes(t, m: PublishedTables, increments: dict[str, DataFrame] | None) -> tuple[Scope, Scope]:
    """The contracts and the reservations to rebuild: the months touched by the increments, or everything.

    A contract also changes with its reservation and its vehicle.
    """
    if increments is None or any(name not in increments for name in WATERMARKED) or "charge_detail" not in m \
            or any(not _differs(t[name], m[name]).isEmpty() for name in EVERY_MONTH):
        return everything(CONTRACTS, t), everything(RESERVATIONS, t)
    i, rentals = increments, t[CONTRACTS.table]
    reservations = documents_of([(i["reservations"], "rsrv_resn"), (i["reservation_charges"], "chrs_resn")])
    vehicles = _differs(t["vehicles"], m["vehicles"]).select("vhcl_int_num").distinct()
    contracts = documents_of([(i["rentals"], "rntl_mvnr"), (i["rental_charges"], "chra_mvnr"), (rentals.join(vehicles, "vhcl_int_num", "left_semi"), "rntl_mvnr"),
                              (rentals.join(reservations, rentals["rsrv_resn"] == reservations["_document"], "left_semi"), "rntl_mvnr")])
    return touched(CONTRACTS, t, m, contracts), touched(RESERVATIONS, t, m, reservations)


def silver_build(spark: SparkSession, t, model_root: str, as_of: dt.date = AS_OF, parallel_jobs: int = 4,
                 increments: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the model from tables ``t``; return (table_name, kind, rows) of what was published.

    ``increments`` holds the rows that came to each watermarked table since ``model_root`` was last built; facts of other
    months then stay as they are. Without them all months are built.
    """
    published: list[tuple[str, str]] = []
    m = PublishedTables(spark, model_root)

    def put(name: str, df: DataFrame, kind: str) -> DataFrame:
        store.publish(spark, df, model_root, name)
        published.append((name, kind))
        return m[name]

    def put_months(name: str, df: DataFrame, scope: Scope, key: str, kind: str = "fact", **layout) -> DataFrame:
        published.append((name, kind))
        return scope.publish(df, model_root, name, key, **layout)

    def put_all(frames: dict[str, DataFrame], kind: str) -> None:
        # Marts that do not read each other are written by concurrent Spark
        # jobs, so small marts share the cluster instead of queueing.
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            futures = {name: pool.submit(store.publish, spark, df, model_root, name) for name, df in frames.items()}
            for name, future in futures.items():
                future.result()
                published.append((name, kind))

    contracts, reservations = _scopes(t, m, increments)
    for name in COPIES:
        put(name, t[name], "copy")
    put("dim_partners", rnt.partners(m.parties), "dimension")
    put("dim_agencies", rnt.agencies(m.parties), "dimension")
    put("dim_rate_plans", m.rate_plans.select("rate_prl", "rate_gdat", "rate_next_gdat", "rate_type", "rate_designation"), "dimension")
    put("dim_dates", build_calendar(spark), "dimension")
    put("dim_charge_types", charge_types(spark), "dimension")
    parts = decode_class_columns(F.col("vhgr_crs"))
    put("dim_vehicle_groups_decoded", m.vehicle_groups.select("*", *[c.alias(n) for n, c in parts.items()]), "dimension")
    put("daily_fx", fx.daily_fx(m.fx_rates), "mart")

    # Stored lines also carry their document's top revision, and current ones their contract's context. What follows from a
    # line alone is then read from its month and written to it, without a shuffle.
    booked_lines = put_months("reservation_charges", reservations.dated_lines(), reservations, "chrs_resn", "copy", hidden=("_top_rev",))
    put_months("reservations", reservations.dated_documents(), reservations, "rsrv_resn", "copy")
    put_months("reservation_lines_current", billing.latest_reservation_lines(booked_lines), reservations, "chrs_resn", together=True)
    put_months("reservation_extras", billing.reservation_extras_rollup(booked_lines), reservations, "rsrv_resn")

    billed_lines = put_months("rental_charges", contracts.dated_lines(), contracts, "chra_mvnr", "copy", hidden=("_top_rev",))
    rentals = put_months("rentals", contracts.dated_documents(), contracts, "rntl_mvnr", "copy")
    lines = put_months("contract_lines_current", billing.latest_contract_lines(billed_lines), contracts, "chra_mvnr", together=True)
    booked, res_lines = m.reservations, m.reservation_lines_current
    if contracts.months is not None:
        of_contracts = rentals.where("rsrv_resn > 0").select("rsrv_resn").distinct()
        booked = booked.join(of_contracts, "rsrv_resn", "left_semi")
        res_lines = res_lines.join(of_contracts, res_lines["chrs_resn"] == of_contracts["rsrv_resn"], "left_semi")
    split = put_months("prepaid_split", billing.prepaid_split(lines, res_lines, statements.with_context(rentals, m.vehicles), keep=("_contract", "_part")),
                       contracts, "chra_mvnr", hidden=("_contract",))
    put_months("contract_summary", billing.contract_summary(lines, rentals), contracts, "rntl_mvnr")
    put_months("rentals_full", rnt.rentals_full(rentals, booked, m.branches, m.vehicles, m.vehicle_groups, lines, m.parties,
                                                keep=("_part",), arrange=store.by_part), contracts, "rntl_mvnr", together=True)
    put_months("charge_detail", statements.charge_detail(split, res_lines, rentals, m.vehicles, keep=("_part",), arrange=store.by_part),
               contracts, "rntl_mvnr", together=True)

    usd = m.rentals.where(F.col("rntl_rental_currency_code") == "USD").select(
        "rntl_mvnr", "rntl_handover_date", "rntl_rental_days", "brnc_code_handover", "vhgr_crs")
    summary_usd = m.contract_summary.join(usd, "rntl_mvnr")
    first_wave = {
        "daily_branch_close": fleet.daily_branch_close(m.rentals, m.rental_charges, m.vehicles, m.reservations, as_of),
        "availability_grid": availability.availability_grid(m.vehicles, m.rentals, m.reservations,
                                                            _manual_or_empty(spark, t), m.branches, as_of),
        "branch_ranking": fleet.branch_ranking(m.branches, m.rentals, m.rental_charges, m.vehicles),
        "annual_kpis": marts.annual_kpis(m.rentals, summary_usd, m.vehicles),
        "annual_demand": demand.annual_demand(m.reservations),
        "demand_by_branch_class": demand.demand_by_branch_class(m.reservations, m.branches, m.vehicle_groups),
        "monthly_utilization": fleet.monthly_utilization(m.rentals, m.vehicles, as_of),
        "fleet_by_dominant_branch": fleet.fleet_by_dominant_branch(m.rentals),
        "advisor_days": fleet.advisor_days(m.rentals, m.vehicles, as_of),
    }
    put_all(first_wave, "mart")
    put_all({
        "daily_occupancy": fleet.daily_occupancy(m.daily_branch_close, None, None),
        "branch_class_kpis": marts.branch_class_kpis(summary_usd, m.rentals, fleet.dominant_vehicle_years(m.rentals),
                                                     m.vehicles, m.demand_by_branch_class),
    }, "mart")
    counts = [m[name].agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "rows")
              for name, kind in published]
    return reduce(DataFrame.unionByName, counts)


def _manual_or_empty(spark: SparkSession, t) -> DataFrame:
    try:
        return t["manual_states"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "id bigint, vhcl_int_num bigint, fecha date, placa string, estado string, "
                                         "nota string, asesor_codigo string, sede_codigo int, created_by string, "
                                         "created_at timestamp")


def build_from_landed(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild the model straight from a folder of landed tables."""
    return silver_build(spark, Tables(spark, data_dir), scratch_dir(spark, "model"), as_of)


def scheduled_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, tenant: int = TENANT,
                      bronze: str | None = None, model: str | None = None) -> DataFrame:
    """The six-hourly job: refresh all sources and rates, gate, rebuild the model.

    Dimensions are copied in full, the four watermarked tables refreshed
    incrementally from their stored marks, and the rate records ingested.
    ``bronze`` is the lasting store of the source tables; a table that it
    lacks is loaded in full first. Reservations above their mark come from
    their table and from the feed of later extracts. Any failure stops the run before the model build; the returned rows
    are the refresh log plus one row per published model table.

    ``model`` is the lasting model. Only months that this run's increments touch are rebuilt, if the model was built from
    the very tables that the run began with; otherwise, as after a stopped run, all are.
    """
    t = Tables(spark, data_dir)
    bronze, model = bronze or scratch_dir(spark, "bronze"), model or scratch_dir(spark, "model")
    as_of_ts = dt.datetime.combine(as_of, dt.time())
    began = _versions(spark, bronze)
    full = ingest.refresh_tables(spark, {s.name: t[s.name] for s in ingest.FULL_SPECS}, bronze,
                                 specs=ingest.FULL_SPECS, tenant=tenant,
                                 force_full=tuple(s.name for s in ingest.FULL_SPECS))
    absent = tuple(name for name in WATERMARKED if name not in began)
    marks = ingest.stored_marks(spark, bronze)
    sources = {name: t[name] for name in WATERMARKED}
    if "reservations" not in absent:
        sources["reservations"] = _changed_reservations(t, marks.get("reservations"))
    incr = ingest.refresh_tables(spark, sources, bronze, marks=marks, as_of=as_of_ts, tenant=tenant, force_full=absent)
    logs, ok = [full.log, incr.log], full.ok and incr.ok
    if ok and "reservations" in absent:
        marks = ingest.stored_marks(spark, bronze)
        feed = ingest.refresh_tables(spark, {"reservations": _changed_reservations(t, marks.get("reservations"))}, bronze,
                                     specs=[s for s in ingest.INCREMENTAL_SPECS if s.name == "reservations"],
                                     marks=marks, as_of=as_of_ts, tenant=tenant)
        logs, ok = [*logs, feed.log], feed.ok
    rates = ingest.ingest_fx_rates(t.fx_rates.select(*[F.col(f.name).cast("string").alias(f.name)
                                                        for f in ingest.LANDED_RATE_SCHEMA.fields]),
                                   store.read_published(spark, bronze, "fx_rates"))
    store.publish(spark, rates, bronze, "fx_rates")
    log = reduce(DataFrame.unionByName, logs).select(F.lit("refresh").alias("step"), "table_name", "status",
                                                     F.col("rows_loaded").alias("rows"))
    if not ok:
        gate = spark.createDataFrame([("gate", "model", "BLOCKED", 0)], "step string, table_name string, status string, rows bigint")
        return log.unionByName(gate)
    built_from = store.read_published(spark, model, "_built_from")
    current = built_from is not None and {r.table_name: r.number for r in built_from.collect()} == began
    built = silver_build(spark, _BronzeWithManual(spark, bronze, t), model, as_of, increments=incr.increments if current else None)
    store.publish(spark, spark.createDataFrame(list(_versions(spark, bronze).items()), "table_name string, number bigint"), model, "_built_from")
    return log.unionByName(built.select(F.lit("build").alias("step"), "table_name", F.col("kind").alias("status"), "rows"))


def _versions(spark: SparkSession, bronze: str) -> dict[str, int]:
    """The numbers of the watermarked tables' newest pointers."""
    pointers = {name: store.newest_pointer(spark, bronze, name) for name in WATERMARKED}
    return {name: p.number for name, p in pointers.items() if p is not None}


def _changed_reservations(t: Tables, mark: dt.datetime | None) -> DataFrame:
    """The newest version above the mark of each reservation, from the table and the feed."""
    rows = t.reservations.unionByName(t.reservation_feed, allowMissingColumns=True)
    if mark is not None:
        rows = rows.where(F.col("rsrv_last_urs_rs_datm") > ingest.wall_time(mark))
    newest = F.max(F.struct("rsrv_last_urs_rs_datm", "sys_upd_datm", F.struct(*rows.columns).alias("row")))
    return rows.groupBy("rsrv_resn").agg(newest.alias("newest")).select("newest.row.*")


class _BronzeWithManual(PublishedTables):
    """Bronze tables, with the operational captures read from their own store."""

    def __init__(self, spark: SparkSession, bronze: str, landed: Tables):
        super().__init__(spark, bronze)
        self.landed = landed

    def __getitem__(self, name: str) -> DataFrame:
        return self.landed[name] if name == "manual_states" else super().__getitem__(name)
