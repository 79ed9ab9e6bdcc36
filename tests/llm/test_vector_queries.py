"""Exact searches among vectors against plain comparisons of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm import vector_blocks
from fleetledger.llm.hard_negatives import mine_negatives, score_limits, slots_of
from fleetledger.llm.inner_products import highest_products
from fleetledger.llm.vector_blocks import Best, whole_products

SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INF = float("nan"), float("inf")


def usable(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def product(a, b, scale):
    return sum(math.floor(scale * x) * math.floor(scale * y) for x, y in zip(a, b))


def expected_products(rows, every, k, scale=1024):
    out = []
    kept = [(i, v) for i, v, *_ in rows if i is not None and usable(v)]
    for i, v in kept:
        if i % every == 0:
            found = sorted((-product(v, w, scale), j) for j, w in kept if j != i)
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(found[:k], 1)]
    return sorted(out)


def expected_negatives(rows, every, scale=256):
    out = []
    kept = [(i, v, x) for i, v, x in rows if i is not None and x is not None and usable(v)]
    for i, v, label in kept:
        if i % every:
            continue
        scored = sorted((-product(v, w, scale), j, x) for j, w, x in kept if j != i)
        for s, j, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s]
            out += [(i, j, rank, n, -s, -t) for rank, (t, n, _) in enumerate(near[:3], 1)]
    return sorted(out)


def groups_of_vectors():
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(12, 8)):
        rows += [(centre + rng.normal(size=8) * 0.5) * rng.choice([0.1, 1, 1, 3]) for _ in range(25)]
    rows += [rows[7]] * 200  # one vector of very many rows: all tie
    rng.shuffle(rows)
    data = [(int(i), [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(rows)]
    odd = [(1000, None, 1), (1010, [1.0, None] * 4, 1), (1020, [NAN] * 8, 1), (1030, [INF] + [0.0] * 7, 1), (1040, [0.0] * 8, 1),
           (1050, [], 2), (1060, [1.0, 2.0], 0), (None, [1.0] * 8, 1), (1070, [1.0] * 8, None), (-20, [-1.0] * 8, 2)]
    return data + odd


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "MOST_ROWS", 90)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_highest_products_of_all_rows(spark, small_blocks):
    rows = groups_of_vectors()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "2 as length")
    assert rows_of(highest_products(df, F.col("vec_id") % 10 == 0)) == expected_products(rows, 10, 10)
    few = df.where("vec_id < 4")
    assert rows_of(highest_products(few, F.col("vec_id") % 2 == 0)) == expected_products([r for r in rows if r[0] is not None and r[0] < 4], 2, 10)
    assert highest_products(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert highest_products(df, F.lit(False)).count() == 0


def test_hard_negatives_of_all_rows(spark, small_blocks):
    rows = groups_of_vectors()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as block", "2 as scores")
    got = rows_of(mine_negatives(df, F.col("vec_id") % 10 == 0))
    assert got == expected_negatives(rows, 10) and len(got) > 200
    assert mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_negatives(df.withColumn("label", F.lit(1)), F.col("vec_id") % 10 == 0).count() == 0


def test_rows_that_share_an_id(spark):
    rows = [(0, [1.0], 1), (0, [2.0], 1), (1, [3.0], 1), (1, [3.0], 1), (2, [2.0], 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(highest_products(df, F.col("vec_id") == 0, scale=1)) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 2)]
    assert rows_of(mine_negatives(df, F.col("vec_id") == 0, scale=1)) == [(0, 1, 1, 2, 3, 2), (0, 1, 1, 2, 3, 2)]


def test_scores_beyond_double_precision():
    a, b = np.array([[2.0 ** 40, 1.0], [2.0 ** 60, 0.0]]), np.array([[2.0 ** 20, 1.0], [2.0 ** 60, 3.0]])
    assert whole_products(a, b).tolist() == [[2 ** 60 + 1, 2 ** 63 - 1], [2 ** 63 - 1, 2 ** 63 - 1]]


def test_best_keeps_smaller_ids_on_ties():
    best = Best(2, 2)
    best.add(np.array([[0, 0, 0], [1, -1, 1]]), np.array([[5, 5, 5], [1, 9, 2]]), np.array([3, 2, 9]))
    best.add(np.array([[0], [1]]), np.array([[5], [2]]), np.array([1]))
    assert list(zip(best.groups, best.scores, best.ids)) == [(0, 5, 1), (0, 5, 2), (1, 2, 1), (1, 2, 9)]


def test_slots_have_no_overlap():
    least, most = score_limits([[200, 100], [10]], 2, 50, 95)
    assert (least[0].tolist(), most[0].tolist(), most[1][0]) == ([100, 50], [190, 95], 9)
    scores = np.array([[191, 190, 100, 99, 95, 50, 49], [9, 8, 5, 4, 10, 0, -3]])
    assert slots_of(scores, least, most).tolist() == [[-1, 0, 0, -1, 1, 1, -1], [2, 2, 2, -1, -1, -1, -1]]
