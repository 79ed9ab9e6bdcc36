"""Report and job plans over one folder of landed tables.

Every function takes ``(spark, data_dir, ...)``, with business parameters
defaulting to the values in :mod:`fleetledger.config`, and returns a lazy
DataFrame with the report's published columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AS_OF, PERIOD_FROM, PERIOD_TO
from ..operators import billing, fleet, fx, operations, planning, reports
from ..operators import rentals as rnt
from ..operators.intervals import rental_days as _rental_days
from ..sources.ingest import missed_by_watermark
from ..sources.tables import Tables


# --- billing model ----------------------------------------------------------

def latest_charge_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract charge lines of each document's highest revision, all columns."""
    t = Tables(spark, data_dir)
    return billing.latest_contract_lines(t.rental_charges)


def prepaid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current contract line split into the prepaid and the counter part."""
    t = Tables(spark, data_dir)
    s = billing.prepaid_split(billing.latest_contract_lines(t.rental_charges),
                              billing.latest_reservation_lines(t.reservation_charges), t.rentals)
    return s.select("chra_mvnr", "rsrv_resn", "chra_inty", "chra_pos", "chra_mser", "chra_chco",
                    "chra_value_rental", "prepaid_rental", "counter_rental", "prepaid_local", "counter_local",
                    "in_reservation")


def contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One billing row per contract: base, extras, gross, discount, net, tax, total (USD)."""
    t = Tables(spark, data_dir)
    return billing.contract_summary(billing.latest_contract_lines(t.rental_charges), t.rentals)


def extras_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-side extra codes, categories and local total per contract."""
    t = Tables(spark, data_dir)
    return billing.extras_rollup(billing.latest_contract_lines(t.rental_charges))


def charge_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contract lines with tax at the rental's percentage (default 19)."""
    t = Tables(spark, data_dir)
    return billing.charge_tax(billing.latest_contract_lines(t.rental_charges), t.rentals)


def charges_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines of both ledgers with category and rounded amounts."""
    t = Tables(spark, data_dir)
    return billing.charges_enriched(billing.latest_contract_lines(t.rental_charges),
                                    billing.latest_reservation_lines(t.reservation_charges))


def charge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-issue of a contract's charge lines changed in its total and its codes."""
    return billing.charge_corrections(Tables(spark, data_dir).rental_charges)


def charge_key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision-key anomalies of the contract ledger in one row."""
    t = Tables(spark, data_dir)
    return billing.charge_key_health(t.rental_charges, t.rentals)


def billable_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts actually rented: a plate and a positive total with tax."""
    t = Tables(spark, data_dir)
    return rnt.billable_contracts(t.rentals, t.vehicles)


def sentinel_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental sentinels as NULLs and flags."""
    return rnt.sentinel_cleanup(Tables(spark, data_dir).rentals)


def money_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental header money in local, contract and USD figures."""
    return rnt.money_projection(Tables(spark, data_dir).rentals)


def class_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered against reserved class per rental."""
    t = Tables(spark, data_dir)
    return rnt.class_change(t.rentals, t.reservations)


def collection_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who collected each rental's rate."""
    t = Tables(spark, data_dir)
    return rnt.collection_channel(t.rentals, t.reservations)


def rentals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals with branch names, plate, model and reserved class."""
    t = Tables(spark, data_dir)
    return rnt.rentals_enriched(t.rentals, t.branches, t.vehicles, t.reservations)


def rentals_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide one-row-per-contract mart."""
    t = Tables(spark, data_dir)
    return rnt.rentals_full(t.rentals, t.reservations, t.branches, t.vehicles, t.vehicle_groups,
                            billing.latest_contract_lines(t.rental_charges), t.parties)


def reservations_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations with both branch names and reserved class levels."""
    t = Tables(spark, data_dir)
    b = F.broadcast(t.branches.select("brnc_code", "brnc_name"))
    g = F.broadcast(t.vehicle_groups.select(F.col("vhgr_crs").alias("_g"), "vhgr_category_level1",
                                            "vhgr_category_level2", "vhgr_category_level3"))
    r = t.reservations.select("rsrv_resn", "brnc_code_handover", "brnc_code_return", "vhgr_crs")
    r = r.join(b.select(F.col("brnc_code").alias("_hb"), F.col("brnc_name").alias("handover_branch")),
               r["brnc_code_handover"] == F.col("_hb"), "left")
    r = r.join(b.select(F.col("brnc_code").alias("_rb"), F.col("brnc_name").alias("return_branch")),
               r["brnc_code_return"] == F.col("_rb"), "left")
    r = r.join(g, r["vhgr_crs"] == g["_g"], "left")
    return r.select("rsrv_resn", "handover_branch", "return_branch", "vhgr_crs",
                    F.col("vhgr_category_level1").alias("class_level1"),
                    F.col("vhgr_category_level2").alias("class_level2"),
                    F.col("vhgr_category_level3").alias("class_level3"))


def fleet_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fleet with branch, class level and state."""
    t = Tables(spark, data_dir)
    return fleet.fleet_current_state(t.vehicles, t.branches, t.vehicle_groups)


# --- time and currency --------------------------------------------------------

def daily_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One official rate per covered day; fails on overlapping ranges."""
    return fx.daily_fx(Tables(spark, data_dir).fx_rates)


def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest publication on or before each rental handover day."""
    t = Tables(spark, data_dir)
    return fx.rate_as_of_handover(t.rentals, t.fx_rates)


def usd_to_local(spark: SparkSession, data_dir: str, missing: str = "null") -> DataFrame:
    """USD contracts' net and total in local currency."""
    t = Tables(spark, data_dir)
    return fx.usd_to_local(t.rentals, t.fx_rates, missing)


def fx_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official-rate net against the source's local net per USD contract."""
    t = Tables(spark, data_dir)
    return fx.fx_gap(t.rentals, t.fx_rates)


def rental_days(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per rental and covered day."""
    return _rental_days(Tables(spark, data_dir).rentals, as_of)


# --- fleet and daily close ------------------------------------------------------

def _close(t: Tables, as_of: dt.date = AS_OF, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    return fleet.daily_branch_close(t.rentals, t.rental_charges, t.vehicles, t.reservations, min(as_of, date_to or as_of), date_from)


def daily_branch_close(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily close per branch and day."""
    return _close(Tables(spark, data_dir), as_of)


def period_kpis(spark: SparkSession, data_dir: str, date_from: dt.date = PERIOD_FROM,
                date_to: dt.date = PERIOD_TO) -> DataFrame:
    """Period totals from the daily close."""
    return fleet.period_kpis(_close(Tables(spark, data_dir), AS_OF, date_from, date_to), date_from, date_to)


def daily_trend(spark: SparkSession, data_dir: str, date_from: dt.date = PERIOD_FROM,
                date_to: dt.date = PERIOD_TO, by_branch: bool = True) -> DataFrame:
    """Rentals, returns and revenue per day (and branch)."""
    return fleet.daily_trend(_close(Tables(spark, data_dir), AS_OF, date_from, date_to), date_from, date_to, by_branch)


def period_branch_ranking(spark: SparkSession, data_dir: str, date_from: dt.date = PERIOD_FROM,
                          date_to: dt.date = PERIOD_TO) -> DataFrame:
    """Branches ranked by period revenue."""
    t = Tables(spark, data_dir)
    return fleet.period_branch_ranking(_close(t, AS_OF, date_from, date_to), t.branches, date_from, date_to)


def daily_occupancy(spark: SparkSession, data_dir: str, date_from: dt.date = PERIOD_FROM,
                    date_to: dt.date = PERIOD_TO) -> DataFrame:
    """Fleet, rented, pending, availability and occupancy per day."""
    return fleet.daily_occupancy(_close(Tables(spark, data_dir), AS_OF, date_from, date_to), date_from, date_to)


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, revenue, utilisation and yield per month."""
    return fleet.monthly_scorecard(_close(Tables(spark, data_dir)))


def scorecard_capacity(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, lookback: int = 30) -> DataFrame:
    """Capacity scorecard with traffic lights."""
    occ = fleet.daily_occupancy(_close(Tables(spark, data_dir), as_of, as_of - dt.timedelta(days=lookback)), None, None)
    return fleet.scorecard_capacity(occ, as_of, lookback)


def scorecard_yield(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, lookback: int = 30) -> DataFrame:
    """Yield scorecard against the same period a year earlier."""
    return fleet.scorecard_yield(_close(Tables(spark, data_dir), as_of, as_of - dt.timedelta(days=lookback + 365)), as_of, lookback)


def branch_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time branch ranking with current fleet and occupancy."""
    t = Tables(spark, data_dir)
    return fleet.branch_ranking(t.branches, t.rentals, t.rental_charges, t.vehicles)


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet in service overall, per branch and per category."""
    t = Tables(spark, data_dir)
    return fleet.fleet_status(t.vehicles, t.vehicle_groups)


def fleet_by_dominant_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per year, dominant branch and class."""
    return fleet.fleet_by_dominant_branch(Tables(spark, data_dir).rentals)


def monthly_utilization(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rented over available vehicle-days per month, branch and class."""
    t = Tables(spark, data_dir)
    return fleet.monthly_utilization(t.rentals, t.vehicles, as_of)


def utilization_matrix(spark: SparkSession, data_dir: str, year: int = 2025, as_of: dt.date = AS_OF) -> DataFrame:
    """Monthly utilisation cross-tab, branches by months."""
    t = Tables(spark, data_dir)
    return fleet.utilization_matrix(fleet.monthly_utilization(t.rentals, t.vehicles, as_of), year)


def advisor_days(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Plate-days, contract-days and spread net revenue per month and advisor."""
    t = Tables(spark, data_dir)
    return fleet.advisor_days(t.rentals, t.vehicles, as_of)


# --- demand -------------------------------------------------------------------


def demand_forecast(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Expected reservations of the three months from ``cut`` on, by branch and class, beside what came and the year before."""
    return planning.demand_forecast(Tables(spark, data_dir).reservations, cut)


# --- commercial reports -------------------------------------------------------

def _current_lines(t: Tables, scope: DataFrame, in_period: bool) -> DataFrame:
    """Current charge lines; for a period, only its contracts' lines are searched for their last revision."""
    lines = t.rental_charges
    if in_period:
        lines = lines.join(scope.select(F.col("rntl_mvnr").alias("chra_mvnr")), "chra_mvnr", "left_semi")
    return billing.latest_contract_lines(lines)


def _report_rows(t: Tables, date_from=None, date_to=None, branches: Sequence[int] = (),
                 classes: Sequence[str] = (), channels: Sequence[str] = ()) -> DataFrame:
    scope = rnt.report_rentals(t.rentals, t.vehicles, date_from, date_to, branches, classes, channels)
    summary = billing.contract_summary(_current_lines(t, scope, bool(date_from or date_to)), t.rentals)
    return reports.report_rows(summary, scope.select(
        "rntl_mvnr", "rntl_rental_days", "brnc_code_handover", "vhgr_crs", "oprt_bed", "rntl_handover_datm",
        "rntl_discount_main_rental", "rntl_discount_secondary_rental"))


def revenue_headline(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                     date_to: dt.date | None = None, branches: Sequence[int] = (), classes: Sequence[str] = (),
                     channels: Sequence[str] = ()) -> DataFrame:
    """Headline revenue totals of billable USD contracts."""
    t = Tables(spark, data_dir)
    return reports.revenue_headline(_report_rows(t, date_from, date_to, branches, classes, channels))


def measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures as name-value rows."""
    return reports.measures_long(revenue_headline(spark, data_dir))


def revenue_mix_by_branch(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                          date_to: dt.date | None = None) -> DataFrame:
    """Base and extras per handover branch."""
    return reports.revenue_mix_by_branch(_report_rows(Tables(spark, data_dir), date_from, date_to))


def _category_lines(t: Tables, date_from=None, date_to=None) -> DataFrame:
    scope = rnt.report_rentals(t.rentals, t.vehicles, date_from, date_to, usd_only_=False)
    enriched = billing.enrich_contract_lines(_current_lines(t, scope, bool(date_from or date_to)))
    return reports.usd_lines_of(enriched, scope)


def revenue_by_charge_category(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                               date_to: dt.date | None = None) -> DataFrame:
    """USD charge lines per category with share of the total."""
    return reports.revenue_by_charge_category(_category_lines(Tables(spark, data_dir), date_from, date_to))


def top_charge_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k charge codes by USD amount."""
    return reports.top_charge_codes(_category_lines(Tables(spark, data_dir)), k)


def _usd_scope(t: Tables, date_from=None, date_to=None) -> DataFrame:
    return rnt.report_rentals(t.rentals, t.vehicles, date_from, date_to)


def class_distribution(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                       date_to: dt.date | None = None) -> DataFrame:
    """Per delivered class: rentals, net, ticket, days, changes and walk-ins."""
    t = Tables(spark, data_dir)
    return reports.class_distribution(_usd_scope(t, date_from, date_to), rnt.class_change(t.rentals, t.reservations))


def class_transitions(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                      date_to: dt.date | None = None) -> DataFrame:
    """Rentals and net per differing reserved-to-delivered class pair."""
    t = Tables(spark, data_dir)
    return reports.class_transitions(_usd_scope(t, date_from, date_to), rnt.class_change(t.rentals, t.reservations))


def top_vehicle_models(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k vehicle models by rentals."""
    return reports.top_vehicle_models(_usd_scope(Tables(spark, data_dir)), k)


def advisor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisors by net revenue with running share."""
    return reports.advisor_ranking(_report_rows(Tables(spark, data_dir)))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the report filters."""
    return reports.filter_domains(Tables(spark, data_dir).rentals)


def _split(t: Tables) -> DataFrame:
    return billing.prepaid_split(billing.latest_contract_lines(t.rental_charges),
                                 billing.latest_reservation_lines(t.reservation_charges), t.rentals)


def contract_listing(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                     date_to: dt.date | None = None, search: str | None = None, k: int | None = None) -> DataFrame:
    """Billable contracts newest first with prepaid and counter parts."""
    t = Tables(spark, data_dir)
    return reports.contract_listing(_report_rows(t, date_from, date_to), _split(t), search, k)


def daily_rate_by_category(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                           date_to: dt.date | None = None) -> DataFrame:
    """Per class category: rentals, days, base, extras and base per day."""
    t = Tables(spark, data_dir)
    return reports.daily_rate_by_category(t.rentals, t.vehicle_groups, date_from, date_to)


def daily_revenue_components(spark: SparkSession, data_dir: str, date_from: dt.date = PERIOD_FROM,
                             date_to: dt.date = PERIOD_TO) -> DataFrame:
    """Header main and secondary revenue per handover day."""
    return reports.daily_revenue_components(Tables(spark, data_dir).rentals, date_from, date_to)


def _priced(t: Tables, date_from=None, date_to=None) -> DataFrame:
    """Priced lines; contracts are chosen first, and only their lines are searched for the last revision and split."""
    contracts = reports.priced_contracts(t.rentals, t.vehicles, fx.daily_fx(t.fx_rates), date_from, date_to)
    reserved = t.reservation_charges
    if date_from or date_to:
        reserved = reserved.join(contracts.where("rsrv_resn > 0").select(F.col("rsrv_resn").alias("chrs_resn")), "chrs_resn", "left_semi")
    split = billing.prepaid_split(_current_lines(t, contracts, True), billing.latest_reservation_lines(reserved), contracts)
    return reports.priced_charge_lines(split, contracts)


def priced_charge_lines(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                        date_to: dt.date | None = None) -> DataFrame:
    """Counter-ledger USD lines priced in local currency."""
    return _priced(Tables(spark, data_dir), date_from, date_to).select(*reports.PRICED_COLUMNS)


def charge_bucket_summary(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                          date_to: dt.date | None = None) -> DataFrame:
    """Counter, prepaid and total per charge bucket, then gross, discount and net."""
    return reports.charge_bucket_summary(_priced(Tables(spark, data_dir), date_from, date_to))


def charge_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and code: contracts, lines, amounts, commissionable flag."""
    return reports.charge_code_summary(_priced(Tables(spark, data_dir)))


def advisor_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commission base per handover advisor."""
    t = Tables(spark, data_dir)
    return reports.advisor_commissions(_priced(t), t.advisors)


def commission_detail(spark: SparkSession, data_dir: str, advisor: int | None = None) -> DataFrame:
    """The lines behind one advisor's commission (by default the advisor with the largest base)."""
    t = Tables(spark, data_dir)
    priced = _priced(t)
    if advisor is None:
        best = reports.advisor_commissions(priced, t.advisors).where(F.col("oprt_bed").isNotNull())
        advisor = best.orderBy(F.desc_nulls_last("base_usd"), F.asc("oprt_bed")).select("oprt_bed").limit(1).scalar()
    return reports.commission_detail(priced, advisor)


def cross_report_consistency(spark: SparkSession, data_dir: str, date_from: dt.date | None = None,
                             date_to: dt.date | None = None) -> DataFrame:
    """Net per branch on the revenue page against the charges page."""
    t = Tables(spark, data_dir)
    return reports.cross_report_consistency(_report_rows(t, date_from, date_to), _priced(t, date_from, date_to))


# --- invoices -------------------------------------------------------------------


def rate_plan_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reservation with the version of its rate plan that was valid at booking."""
    t = Tables(spark, data_dir)
    return rnt.rate_plan_at_booking(t.reservations, t.rate_plans)


# --- annual and branch-class marts ---------------------------------------------

def _summary_usd(t: Tables) -> DataFrame:
    summary = billing.contract_summary(billing.latest_contract_lines(t.rental_charges), t.rentals)
    r = t.rentals.where(F.col("rntl_rental_currency_code") == F.lit("USD")).select(
        "rntl_mvnr", "rntl_handover_date", "rntl_rental_days", "brnc_code_handover", "vhgr_crs")
    return summary.join(r, "rntl_mvnr")


# --- availability and manual states ----------------------------------------------


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations whose changes arrived too late for the watermark refresh."""
    t = Tables(spark, data_dir)
    return missed_by_watermark(t.reservations, t.reservation_feed)


# --- ledger and statements ---------------------------------------------------------


def occupancy_matrix(spark: SparkSession, data_dir: str, year: int = 2026, as_of: dt.date = AS_OF) -> DataFrame:
    """Branches by month: occupancy of the daily close as rented over fleet days."""
    from ..operators.reshape import metric_matrix

    close = _close(Tables(spark, data_dir), as_of).where(F.year("day") == year)
    return metric_matrix(close, ["brnc_code"], F.month("day"), list(range(1, 13)), "rented", "fleet", prefix="m")


def reservation_extras_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reservation: codes, categories and local total over every revision."""
    return billing.reservation_extras_rollup(Tables(spark, data_dir).reservation_charges)


# --- records captured at the branches -------------------------------------------

def vehicle_issue_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Vehicle issues by type, severity and branch."""
    return operations.vehicle_issue_report(operations.of_kind(Tables(spark, data_dir).captures, "VEHICLE_ISSUES"), date_from, date_to)


def incident_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Incidents and their estimated cost by type, status and month."""
    return operations.incident_report(operations.of_kind(Tables(spark, data_dir).captures, "INCIDENTS"), date_from, date_to)


def checklist_compliance(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Scores of the branches' opening and closing checks."""
    return operations.checklist_compliance(operations.of_kind(Tables(spark, data_dir).captures, "CHECKLISTS"), date_from, date_to)


def transfer_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Vehicle transfers by reason, priority and flow."""
    return operations.transfer_report(operations.of_kind(Tables(spark, data_dir).captures, "TRANSFERS"), date_from, date_to)


def support_sla_report(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Support tickets and breached deadlines by category, priority and month."""
    return operations.support_sla_report(operations.of_kind(Tables(spark, data_dir).captures, "SUPPORT_TICKETS"), date_from, date_to)


def missing_documents_aging(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Missing contract documents by type, severity and age."""
    return operations.missing_documents_aging(operations.of_kind(Tables(spark, data_dir).captures, "MISSING_DOCUMENTS"), date_from, date_to)


def open_alerts(spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Counts of open cases for the home page."""
    parts = [operations.of_kind(Tables(spark, data_dir).captures, kind) for kind in ("INCIDENTS", "VEHICLE_ISSUES", "SUPPORT_TICKETS", "MISSING_DOCUMENTS")]
    return operations.open_alerts(*parts, date_from, date_to)


def case_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records captured at the branches, newest first within their kind."""
    t = Tables(spark, data_dir)
    return operations.case_register(t.captures, t.branches, t.vehicles)
