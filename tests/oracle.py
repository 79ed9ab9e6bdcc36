"""Compare a Spark plan with its SQL formulation run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("branches", "vehicle_groups", "advisors", "fx_rates", "vehicles", "reservations",
          "reservation_feed", "rentals", "rental_charges", "reservation_charges", "invoices",
          "manual_states", "captures", "change_requests", "parties", "rate_plans")


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 0):020.0f}"))
        elif isinstance(v, (int, decimal.Decimal)):
            out.append((1, f"{float(v):030.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _equal(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float, decimal.Decimal)) and isinstance(b, (int, float, decimal.Decimal)):
        if isinstance(a, float) or isinstance(b, float):
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)) * 1e-9)
        da, db = decimal.Decimal(a), decimal.Decimal(b)
        # DuckDB divides decimals in double precision, so an exact tie can
        # round one unit of the last place apart.
        unit = decimal.Decimal(1).scaleb(min(da.as_tuple().exponent, db.as_tuple().exponent))
        return abs(da - db) <= unit
    return a == b


def compare(spark_df, data_dir: str, sql: str, tol: float = 0.0101):
    """Assert the Spark result equals the SQL result as a multiset of rows."""
    cols, expected = run_sql(data_dir, sql)
    if list(spark_df.columns) != cols and set(cols) <= set(spark_df.columns):
        # Plans that return whole source rows are checked on the published columns.
        spark_df = spark_df.select(*cols)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _equal(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
