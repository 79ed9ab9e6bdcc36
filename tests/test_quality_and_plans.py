"""Profiling checks, ranking helpers and physical-plan properties of every report plan."""

import inspect

import pytest
from pyspark.sql import functions as F
from fleetledger.operators import quality
from fleetledger.plans import queries


def test_column_profile_counts_and_ranges(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", 1.5), (2, None, 2.5), (None, "B", 2.5)],
                               "k int, s string, x double")
    p = {r.column_name: r for r in quality.column_profile(df).collect()}
    assert (p["k"].null_count, p["k"].distinct_count, p["k"].min_value, p["k"].max_value) == (1, 2, "1", "2")
    assert (p["s"].distinct_count, p["s"].min_value, p["s"].null_pct) == (2, None, 25.0)
    assert p["x"].data_type == "double" and p["x"].max_value == "2.5"


def test_approx_profile_is_exact_when_small_and_close_when_large(spark):
    df = spark.range(0, 20000).select((F.col("id") % 37).alias("small"), F.col("id").alias("big"),
                                      F.when(F.col("id") % 2 == 0, F.col("id")).alias("half"))
    p = {r.column_name: r for r in quality.approx_column_profile(df).collect()}
    assert p["small"].approx_distinct == 37
    assert abs(p["big"].approx_distinct - 20000) <= 0.05 * 20000
    assert p["half"].null_count == 10000


def test_top_values_ranks_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("b",), (None,)], "s string")
    rows = quality.top_values(df).orderBy("rank").collect()
    assert [(r.rank, r.value, r.frequency) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_column_roles(spark):
    df = spark.range(0, 100).select(F.col("id").alias("key_id"), (F.col("id") % 3).alias("cat"))
    roles = {r.column_name: r for r in quality.column_roles(df, quality.column_profile(df)).collect()}
    assert roles["key_id"].is_key and not roles["key_id"].is_categorical
    assert roles["cat"].is_categorical and not roles["cat"].is_key


PLANS = [n for n, f in inspect.getmembers(queries, inspect.isfunction)
         if not n.startswith("_") and f.__module__ == queries.__name__]


@pytest.mark.parametrize("name", PLANS)
def test_plans_stay_in_the_jvm_and_avoid_cartesian_joins(spark, sf0001, name):
    plan = getattr(queries, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_score_kpis_bounds_are_inclusive_and_null_is_gray(spark):
    from fleetledger.functions.lights import score_kpis

    kpis = spark.createDataFrame([("served", 95.0), ("served2", 92.0), ("lost", 3.0), ("util", 88.0), ("util2", 69.9),
                                  ("none", None)], "kpi string, value double")
    th = spark.createDataFrame([("served", "higher", 95.0, None, 92.0, None), ("served2", "higher", 95.0, None, 92.0, None),
                                ("lost", "lower", 3.0, None, 5.0, None), ("util", "band", 80.0, 88.0, 70.0, 92.0),
                                ("util2", "band", 80.0, 88.0, 70.0, 92.0), ("none", "higher", 1.0, None, 0.0, None)],
                               "kpi string, direction string, green_a double, green_b double, yellow_a double, "
                               "yellow_b double")
    out = {r.kpi: r.light for r in score_kpis(kpis, th).collect()}
    assert out == {"served": "green", "served2": "yellow", "lost": "green", "util": "green", "util2": "red",
                   "none": "gray"}


def test_approx_profile_meets_its_bounds_on_the_charge_ledger(spark, sf001):
    import os

    import duckdb

    from fleetledger.plans import jobs

    path = os.path.join(sf001, "rental_charges.parquet")
    got = {r.column_name: r for r in jobs.approx_column_profile(spark, sf001).collect()}
    con = duckdb.connect()
    for name, r in got.items():
        exact, nulls = con.execute(
            f'SELECT count(DISTINCT "{name}"), count(*) - count("{name}") FROM read_parquet(\'{path}\')').fetchall()[0]
        assert r.null_count == nulls
        if exact <= 100:
            assert r.approx_distinct == exact, name
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact, name


def test_top_values_of_low_cardinality_columns_match_a_brute_force_count(spark, sf001):
    import collections
    import os

    import pyarrow.parquet as pq

    from fleetledger.plans import jobs

    table = pq.read_table(os.path.join(sf001, "rentals.parquet")).to_pydict()
    got = {}
    for r in jobs.top_values(spark, sf001).where("rank IS NOT NULL").collect():
        got.setdefault(r.column_name, []).append((r.rank, r.value, r.frequency))
    for name, ranked in got.items():
        counts = collections.Counter(v for v in table[name] if v is not None)
        assert len(counts) <= 100
        spark_text = {value for _, value, _ in ranked}
        top = sorted(ranked)[:5]
        freqs = [f for _, _, f in top]
        assert freqs == sorted(counts.values(), reverse=True)[:5], name
        assert len(spark_text) == min(5, len(counts))
