"""Invoice capture, lifecycle and reconciliation; manual states and the availability grid."""

import datetime as dt

from fleetledger.operators import access
from fleetledger.plans import jobs, queries
from fleetledger.sources import store
from fleetledger.sources.tables import Tables

from .frames import RENTAL_COLS, D, day, rental, ts

DRAFT = ("invoice_id bigint, contract string, branch int, counter decimal(18,2), prepaid decimal(18,2), captured_at timestamp, issued_on date, "
         "captured_by string")
INV = ("invoice_id bigint, rntl_mvnr bigint, sede_codigo int, fecha_emision date, monto_base decimal(18,2), "
       "iva decimal(18,2), monto_total decimal(18,2), monto_prepagado decimal(18,2), monto_counter decimal(18,2), "
       "prepaid boolean, finalizada boolean, revisada boolean, capturado_at timestamp, capturado_por string, "
       "finalizada_at timestamp, finalizada_por string, revisada_at timestamp, revisada_por string")
CHANGES = ("invoice_id bigint, seq int, action string, actor string, at timestamp, monto_counter decimal(18,2), "
           "monto_prepagado decimal(18,2)")
MANUAL = ("id bigint, vhcl_int_num bigint, fecha date, placa string, estado string, nota string, asesor_codigo string, "
          "sede_codigo int, created_by string, created_at timestamp")


def _drafts(spark, rows):
    return spark.createDataFrame([(*row, day("2026-10-01"), "caja") for row in rows], DRAFT)


def _stored(spark, root):
    invoices = {r.invoice_id: r for r in store.read_published(spark, root, "invoices").collect()}
    return invoices, {r.invoice_id: r.reject_reason for r in store.read_published(spark, root, "rejected_drafts").collect()}


def test_captured_drafts_are_stored_once(spark, tmp_path):
    root, t0 = str(tmp_path), ts("2026-10-01 10:00:00")
    first = _drafts(spark, [(1, "10", 11, D(119), D(0), t0), (2, "10", 12, D(5), D(0), t0 + dt.timedelta(hours=1)), (3, "x", 11, D(5), D(0), t0)])
    for _ in range(2):
        jobs.capture_invoices(spark, first, root)
        invoices, rejected = _stored(spark, root)
        assert rejected == {2: "DUPLICATE", 3: "BAD_CONTRACT"} and set(invoices) == {1}
    r = invoices[1]
    assert (r.rntl_mvnr, r.sede_codigo, r.monto_base, r.iva, r.finalizada, r.capturado_por) == (10, 11, D(100), D(19), False, "caja")
    jobs.capture_invoices(spark, _drafts(spark, [(4, "10", 11, D(7), D(0), t0), (5, "11", 11, D(7), D(0), t0)]), root)
    invoices, rejected = _stored(spark, root)
    assert set(invoices) == {1, 5} and rejected[4] == "DUPLICATE"
    assert store.read_published(spark, root, "invoices").count() == 2


def test_two_captures_at_once_lose_nothing(spark, tmp_path, monkeypatch):
    root, t0 = str(tmp_path), ts("2026-10-01 10:00:00")
    jobs.capture_invoices(spark, _drafts(spark, []), root)
    add = store.add_changes

    def slower(*args, **kwargs):
        monkeypatch.setattr(store, "add_changes", add)
        jobs.capture_invoices(spark, _drafts(spark, [(1, "10", 12, D(50), D(0), t0), (2, "20", 12, D(50), D(0), t0)]), root)
        add(*args, **kwargs)

    monkeypatch.setattr(store, "add_changes", slower)
    jobs.capture_invoices(spark, _drafts(spark, [(3, "10", 11, D(7), D(0), t0), (4, "30", 11, D(7), D(0), t0)]), root)
    invoices, rejected = _stored(spark, root)
    assert set(invoices) == {1, 2, 4} and rejected == {3: "DUPLICATE"}


def _invoice(i, mvnr, total, final=False, reviewed=False):
    return (i, mvnr, 11, day("2026-10-02"), None, None, D(total), D(0), D(total), False, final, reviewed,
            ts("2026-10-02 10:00:00"), "caja", None, None, None, None)


def test_rate_plan_versions_come_from_their_table(spark, sf0001):
    versions = {(r.rate_prl, r.rate_gdat, r.rate_next_gdat) for r in Tables(spark, sf0001).rate_plans.collect()}
    found = queries.rate_plan_at_booking(spark, sf0001).collect()
    assert found and {(r.rate_prl, r.rate_gdat, r.rate_next_gdat) for r in found} <= versions


def test_branch_scope(spark):
    rentals = spark.createDataFrame([rental(1, branch=11), rental(2, branch=12), rental(3, branch=13)], RENTAL_COLS)
    # Made-up grants for the test.
    grants = spark.createDataFrame([("u1", "11", False), ("u1", "11", False), ("u2", "*", False), ("u4", None, True)],
                                   "user string, branch string, is_admin boolean")
    seen = lambda u: sorted(r.rntl_mvnr for r in access.scope_to_branches(rentals, grants, u, "brnc_code_handover").collect())
    assert seen("u1") == [1] and seen("u2") == [1, 2, 3] and seen("u3") == [] and seen("u4") == [1, 2, 3]
