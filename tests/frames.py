"""Small hand-built frames for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

CHARGE_COLS = ("chra_mvnr bigint, chra_konr int, chra_inty string, chra_pos int, chra_mser int, chra_unit_num int, "
               "chra_chco string, rntl_rental_currency_code string, chra_value_rental decimal(18,2), "
               "chra_value_local decimal(18,5)")
RES_CHARGE_COLS = ("chrs_resn bigint, chrs_konr int, chrs_inty string, chrs_pos int, chrs_unit_num int, chrs_chco string, "
                   "rsrv_rental_currency_code string, chrs_value_rental decimal(18,2), chrs_value_local decimal(18,5)")
RENTAL_COLS = ("rntl_mvnr bigint, rsrv_resn bigint, vhcl_int_num bigint, rntl_rental_currency_code string, "
               "rntl_revenue_rental decimal(18,2), rntl_tax_rental decimal(18,2), rntl_discount_rental decimal(18,2), "
               "rntl_handover_date timestamp_ntz, rntl_return_date timestamp_ntz, brnc_code_handover int, "
               "brnc_code_return int, oprt_bed bigint, rntl_tax_percentage_m decimal(5,2)")


def D(x) -> Decimal:
    return Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def charge(doc, rev, side, pos, code, value, mser=0, cur="USD", local=None):
    return (doc, rev, side, pos, mser, 1, code, cur, D(value), D(local if local is not None else value * 4000))


def res_charge(resn, rev, side, pos, code, value, cur="USD"):
    return (resn, rev, side, pos, 1, code, cur, D(value), D(value * 4000))


def rental(mvnr, resn=0, vehicle=None, cur="USD", revenue=0, tax=0, discount=0, handover="2026-10-01 10:00:00",
           ret="2026-10-03 10:00:00", branch=11, advisor=None, tax_pct=None):
    return (mvnr, resn, vehicle, cur, D(revenue), D(tax), D(discount), ts(handover) if handover else None,
            ts(ret) if ret else None, branch, branch, advisor, D(tax_pct) if tax_pct is not None else None)
