"""Reports over the hand-captured operational tables.

Each report is one grouping-sets aggregate: a TOTAL row plus one row per
value of each breakdown, tagged with the breakdown's name, so a report
is a single scan and a single shuffle however many breakdowns it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import pct
from ..functions.ranking import global_position

#: Statuses of cases that still need work.
OPEN_STATUSES = ("ABIERTO", "ABIERTA", "OPEN", "EN_PROCESO", "EN_GESTION", "PENDIENTE", "ESCALADA", "ESCALADO", "SOLICITADO", "APROBADO", "EN_TRANSITO")


def of_kind(captures: DataFrame, kind: str) -> DataFrame:
    """The records of one kind: VEHICLE_ISSUES, INCIDENTS, CHECKLISTS, TRANSFERS, SUPPORT_TICKETS or MISSING_DOCUMENTS."""
    return captures.where(F.col("kind") == kind)


#: Prefix of each kind's own columns, and those that name its category and level.
KINDS = {"VEHICLE_ISSUES": ("nove", "type", "severity"), "INCIDENTS": ("inci", "type", "severity"), "CHECKLISTS": ("chkl", "type", None),
         "TRANSFERS": ("tras", "reason", "priority"), "SUPPORT_TICKETS": ("sopt", "category", "priority"), "MISSING_DOCUMENTS": ("cosf", "missing_type", "severity")}


def case_register(captures: DataFrame, branches: DataFrame, vehicles: DataFrame) -> DataFrame:
    """All captured records in one list with branch and plate, numbered within their kind from the newest.

    Issues and transfers carry their plate; that of an incident is looked up by its vehicle.
    """
    def own(part: int) -> Column:
        chosen = F.lit(None).cast("string")
        for kind, (prefix, category, level) in KINDS.items():
            column = (category, level, "status" if level else None)[part]
            if column:
                chosen = F.when(F.col("kind") == kind, F.col(f"{prefix}_{column}")).otherwise(chosen)
        return chosen

    plates = vehicles.select(F.col("vhcl_int_num").alias("_vehicle"), F.col("vhcl_plate").alias("_plate"))
    names = F.broadcast(branches.select(F.col("brnc_code").alias("_branch"), "brnc_name"))
    wanted = F.when(F.col("kind") == "INCIDENTS", F.col("vhcl_int_num")).otherwise(-1 - F.pmod("capture_id", F.lit(4096)))  # spreads what has no match
    rows = captures.withColumn("_wanted", wanted).join(plates, F.col("_wanted") == F.col("_vehicle"), "left").join(names, F.col("brnc_code") == F.col("_branch"), "left")
    plate = F.when(F.col("kind").isin("VEHICLE_ISSUES", "TRANSFERS"), F.col("vhcl_plate")).when(F.col("kind") == "INCIDENTS", F.col("_plate"))
    rows = rows.select("kind", F.col("capture_id").alias("case_id"), F.col("capture_date").alias("day"), F.col("brnc_name").alias("branch"), plate.alias("plate"),
                       own(0).alias("category"), own(1).alias("level"), own(2).alias("status"))
    return (global_position(rows, F.col("day"), [F.desc("case_id")], groups=("kind",))
            .select("kind", "case_id", "position", "day", "branch", "plate", "category", "level", "status"))


def _period(df: DataFrame, date_col: str, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    if date_from is not None:
        df = df.where(F.col(date_col) >= F.lit(date_from))
    if date_to is not None:
        df = df.where(F.col(date_col) <= F.lit(date_to))
    return df


def _lists(df: DataFrame, **lists: Sequence[str] | None) -> DataFrame:
    for col, values in lists.items():
        if values is not None:
            df = df.where(F.col(col).isin(list(values)))
    return df


def breakdown_report(df: DataFrame, breakdowns: dict[str, Column], measures: list[Column]) -> DataFrame:
    """TOTAL plus one row per value of each breakdown, via grouping sets."""
    keyed = df.select("*", *[c.cast("string").alias(f"_b_{name}") for name, c in breakdowns.items()])
    keys = [f"_b_{name}" for name in breakdowns]
    agg = keyed.groupingSets([[]] + [[k] for k in keys], *keys).agg(F.grouping_id().alias("_gid"), *measures)
    n = len(keys)
    label = F.lit("TOTAL")
    value = F.lit(None).cast("string")
    for i, name in enumerate(breakdowns):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        label = F.when(F.col("_gid") == gid, F.lit(name.upper())).otherwise(label)
        value = F.when(F.col("_gid") == gid, F.col(f"_b_{name}")).otherwise(value)
    names = [m for m in agg.columns if m not in keys and m != "_gid"]
    return agg.select(label.alias("breakdown"), value.alias("value"), *names)


def _is_open(status: Column) -> Column:
    return F.upper(status).isin(*OPEN_STATUSES)


def vehicle_issue_report(issues: DataFrame, date_from=None, date_to=None, statuses=None, severities=None) -> DataFrame:
    """Vehicle issues: total, open, severe and escalated by type, severity and branch."""
    d = _lists(_period(issues, "capture_date", date_from, date_to), nove_status=statuses, nove_severity=severities)
    return breakdown_report(d, {"type": F.col("nove_type"), "severity": F.col("nove_severity"),
                                "branch": F.col("brnc_code")}, [
        F.count(F.lit(1)).alias("issues"), F.count_if(_is_open(F.col("nove_status"))).alias("open"),
        F.count_if(F.upper("nove_severity").isin("ALTA", "CRITICA")).alias("severe"),
        F.count_if(F.upper("nove_status") == "ESCALADA").alias("escalated")])


def incident_report(incidents: DataFrame, date_from=None, date_to=None, statuses=None, severities=None) -> DataFrame:
    """Incidents: total, open, critical and estimated cost by type, status and month."""
    d = _lists(_period(incidents, "capture_date", date_from, date_to), inci_status=statuses, inci_severity=severities)
    return breakdown_report(d, {"type": F.col("inci_type"), "status": F.col("inci_status"),
                                "month": F.date_format("capture_date", "yyyy-MM")}, [
        F.count(F.lit(1)).alias("incidents"), F.count_if(_is_open(F.col("inci_status"))).alias("open"),
        F.count_if(F.upper("inci_severity") == "CRITICA").alias("critical"),
        F.sum("inci_estimated_cost").cast("decimal(28,2)").alias("estimated_cost")])


CHECKLIST_ITEMS = ("chkl_caja_ok", "chkl_oficina_limpia", "chkl_inventario_vehiculos_ok", "chkl_documentos_organizados",
                   "chkl_sistema_operativo_ok", "chkl_seguridad_ok", "chkl_combustible_disponible")


def checklist_compliance(checklists: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Checklist scores: mean, below 5, perfect 7s; pass rate per item; mean per branch."""
    d = _period(checklists, "capture_date", date_from, date_to)
    summary = breakdown_report(d, {"branch": F.col("brnc_code"), "type": F.col("chkl_type")}, [
        F.count(F.lit(1)).alias("checklists"), F.round(F.avg("chkl_score"), 2).alias("mean_score"),
        F.count_if(F.col("chkl_score") < 5).alias("low_scores"), F.count_if(F.col("chkl_score") == 7).alias("perfect_scores"),
        F.lit(None).cast("double").alias("pass_pct")])
    items = d.select(F.inline(F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).alias("ok")) for i in CHECKLIST_ITEMS])))
    per_item = items.groupBy("item").agg(F.count(F.lit(1)).alias("checklists"), F.count_if(F.col("ok") == 1).alias("_p"))
    per_item = per_item.select(F.lit("ITEM").alias("breakdown"), F.col("item").alias("value"), "checklists",
                               F.lit(None).cast("double").alias("mean_score"), F.lit(None).cast("bigint").alias("low_scores"),
                               F.lit(None).cast("bigint").alias("perfect_scores"), pct("_p", "checklists").alias("pass_pct"))
    return summary.unionByName(per_item)


def transfer_report(transfers: DataFrame, date_from=None, date_to=None, statuses=None) -> DataFrame:
    """Transfers: completed, pending, cost, distance, by reason, priority and origin-destination flow."""
    d = _lists(_period(transfers, "capture_date", date_from, date_to), tras_status=statuses)
    flow = F.concat_ws(" -> ", F.col("brnc_code").cast("string"), F.col("brnc_code_destination").cast("string"))
    return breakdown_report(d, {"reason": F.col("tras_reason"), "priority": F.col("tras_priority"), "flow": flow}, [
        F.count(F.lit(1)).alias("transfers"), F.count_if(F.upper("tras_status") == "COMPLETADO").alias("completed"),
        F.count_if(_is_open(F.col("tras_status"))).alias("pending"),
        F.sum("tras_cost").cast("decimal(28,2)").alias("cost"),
        F.round(F.avg("tras_distance_km"), 1).alias("mean_distance_km"),
        F.round(F.avg("tras_duration_hours").cast("double"), 1).alias("mean_hours")])


def support_sla_report(tickets: DataFrame, date_from=None, date_to=None, statuses=None) -> DataFrame:
    """Support tickets: open, urgent and SLA breaches with breach rate, by category, priority and month."""
    d = _lists(_period(tickets, "capture_date", date_from, date_to), sopt_status=statuses)
    return breakdown_report(d, {"category": F.col("sopt_category"), "priority": F.col("sopt_priority"),
                                "month": F.date_format("capture_date", "yyyy-MM")}, [
        F.count(F.lit(1)).alias("tickets"), F.count_if(_is_open(F.col("sopt_status"))).alias("open"),
        F.count_if(F.upper("sopt_priority") == "URGENTE").alias("urgent"),
        F.count_if(F.col("sopt_sla_breach_flg") == 1).alias("breaches"),
        pct(F.count_if(F.col("sopt_sla_breach_flg") == 1), F.count(F.lit(1))).alias("breach_pct")])


AGE_BANDS = (1, 3, 7, 14, 30)


def age_band(age: Column) -> Column:
    """Bands ending at 1, 3, 7, 14 and 30 days, then over 30; NULL age lands in the last band."""
    band = F.lit(f">{AGE_BANDS[-1]}")
    lo = 0
    expr = None
    for hi in AGE_BANDS:
        label = f"{lo}-{hi}"
        expr = (F.when(age <= hi, F.lit(label)) if expr is None else expr.when(age <= hi, F.lit(label)))
        lo = hi + 1
    return F.when(age.isNull(), band).otherwise(expr.otherwise(band))


def missing_documents_aging(documents: DataFrame, date_from=None, date_to=None, severities=None) -> DataFrame:
    """Missing documents: severe, older than 7 days and escalated, by type, severity and age band."""
    d = _lists(_period(documents, "capture_date", date_from, date_to), cosf_severity=severities)
    return breakdown_report(d, {"type": F.col("cosf_missing_type"), "severity": F.col("cosf_severity"),
                                "age_band": age_band(F.col("cosf_age_days"))}, [
        F.count(F.lit(1)).alias("documents"), F.count_if(F.upper("cosf_severity").isin("ALTA", "CRITICA")).alias("severe"),
        F.count_if(F.col("cosf_age_days") > 7).alias("older_than_7"),
        F.count_if(F.upper("cosf_status") == "ESCALADO").alias("escalated")])


def open_alerts(incidents: DataFrame, issues: DataFrame, tickets: DataFrame, documents: DataFrame,
                date_from=None, date_to=None) -> DataFrame:
    """Home-page counters; missing documents ignore the period."""
    from ..functions.frames import merge_single_rows

    return merge_single_rows(
        _period(incidents, "capture_date", date_from, date_to).agg(
            F.count_if(_is_open(F.col("inci_status"))).alias("open_incidents")),
        _period(issues, "capture_date", date_from, date_to).agg(
            F.count_if(_is_open(F.col("nove_status"))).alias("open_vehicle_issues")),
        _period(tickets, "capture_date", date_from, date_to).agg(
            F.count_if(F.col("sopt_sla_breach_flg") == 1).alias("sla_breaches")),
        documents.agg(F.count_if(_is_open(F.col("cosf_status"))).alias("missing_documents")))
