"""Reports on records captured at the branches, on a few made-up rows with known totals."""

import datetime as dt

from fleetledger.functions.money import pct
from fleetledger.operators import operations as ops
from fleetledger.plans import queries

DAY = dt.date(2026, 10, 5)


def rows_of(df):
    return {(r.breakdown, r.value): r for r in df.collect()}


def test_issues_incidents_and_transfers(spark):
    issues = spark.createDataFrame([(DAY, 11, "LLANTA", "ALTA", "ABIERTA"), (DAY, 12, "LLANTA", "BAJA", "RESUELTA"), (DAY, 11, "MOTOR", "CRITICA", "ESCALADA")],
                                   "capture_date date, brnc_code int, nove_type string, nove_severity string, nove_status string")
    got = rows_of(ops.vehicle_issue_report(issues))
    assert got["TOTAL", None][2:] == (3, 2, 2, 1) and got["TYPE", "LLANTA"].issues == 2 and got["BRANCH", "11"].open == 2
    incidents = spark.createDataFrame([(DAY, "CHOQUE", "CRITICA", "ABIERTO", 100), (DAY, "ROBO", "BAJA", "CERRADO", 50)],
                                      "capture_date date, inci_type string, inci_severity string, inci_status string, inci_estimated_cost int")
    got = rows_of(ops.incident_report(incidents))
    assert got["TOTAL", None][2:5] == (2, 1, 1) and got["TOTAL", None].estimated_cost == 150 and got["MONTH", "2026-10"].incidents == 2
    transfers = spark.createDataFrame([(DAY, 11, 12, "A", "ALTA", "COMPLETADO", 10, 5, 1), (DAY, 11, 12, "A", "BAJA", "EN_TRANSITO", 20, 15, 2), (DAY, 12, 11, "B", "BAJA", "CANCELADO", 0, 1, 3)],
                                      "capture_date date, brnc_code int, brnc_code_destination int, tras_reason string, tras_priority string, tras_status string, tras_cost int,"
                                      " tras_distance_km int, tras_duration_hours int")
    got = rows_of(ops.transfer_report(transfers))
    assert (got["TOTAL", None].completed, got["TOTAL", None].pending) == (1, 1) and got["FLOW", "11 -> 12"].cost == 30


def test_tickets_and_documents(spark):
    tickets = spark.createDataFrame([(DAY, "RED", "URGENTE", "ABIERTO", 1), (DAY, "RED", "BAJA", "CERRADO", 0)],
                                    "capture_date date, sopt_category string, sopt_priority string, sopt_status string, sopt_sla_breach_flg int")
    assert rows_of(ops.support_sla_report(tickets))["TOTAL", None][2:] == (2, 1, 1, 1, 50.0)
    papers = spark.createDataFrame([(DAY, "FIRMA", "ALTA", 8, "PENDIENTE"), (DAY, "FIRMA", "BAJA", None, "ESCALADO"), (DAY, "CEDULA", "BAJA", 1, "SUBSANADO")],
                                   "capture_date date, cosf_missing_type string, cosf_severity string, cosf_age_days int, cosf_status string")
    got = rows_of(ops.missing_documents_aging(papers))
    assert got["TOTAL", None][2:] == (3, 1, 1, 1) and got["AGE_BAND", ">30"].documents == 1 and got["AGE_BAND", "8-14"].documents == 1


def test_checklists(spark):
    items = ", ".join(f"{c} int" for c in ops.CHECKLIST_ITEMS)
    checks = spark.createDataFrame([(DAY, 11, "APERTURA", 7, *[1] * 7), (DAY, 11, "CIERRE", 4, 0, *[1] * 6)], f"capture_date date, brnc_code int, chkl_type string, chkl_score int, {items}")
    got = rows_of(ops.checklist_compliance(checks))
    assert (got["TOTAL", None].mean_score, got["TOTAL", None].low_scores, got["TOTAL", None].perfect_scores) == (5.5, 1, 1)
    assert got["ITEM", ops.CHECKLIST_ITEMS[0]].pass_pct == 50 and got["ITEM", ops.CHECKLIST_ITEMS[1]].pass_pct == 100


def test_register_keeps_every_record(spark, odd):
    rows = queries.case_register(spark, odd).collect()
    captures = spark.read.parquet(f"{odd}/captures.parquet").collect()
    assert sorted(r.case_id for r in rows) == sorted(r.capture_id for r in captures)
    for kind in {r.kind for r in rows}:
        own = sorted((r for r in rows if r.kind == kind), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (r.day, r.case_id), reverse=True)


def test_percentages_round_once(spark):
    assert spark.sql("select cast(1234499999 as bigint) a, cast(10000000000 as bigint) b").select(pct("a", "b")).first()[0] == 12.34
