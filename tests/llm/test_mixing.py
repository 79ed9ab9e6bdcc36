"""Properties of the mix: targets, bounds, repeats and odd rows."""

import random
import re
from collections import defaultdict

import pytest

from fleetledger.llm.mixing import mix_sources, targets


def test_targets_are_filled_by_weight_and_capped():
    got = targets({"b": 100, "a": 10, None: 1000, "c": 0}, (5, 2, 1), 3)
    assert got["a"] == 30 and got["c"] == 0 and sum(got.values()) == pytest.approx(1110)
    assert got["b"] == 300 and got[None] == pytest.approx(780)
    assert targets({}, (5,), 3) == {}


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 1, 7, 40, 400]), rng.choice(["x", "x", "x", "x", "y", "é", "", None])) for i in range(3000)]
    rows += [(5000, None, "x"), (5001, " \n", "only empty"), (5002, "tiny  source\tof four", "tiny"), (5003, "w " * 30000, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as blocks")
    got = mix_sources(df).collect()
    assert sorted(got) == sorted(mix_sources(df.repartition(5)).collect())
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    sizes = {r.source: r.source_size for r in got}
    assert target == pytest.approx(targets(sizes, (5, 2, 1), 3))
    for source in target:
        assert abs(taken[source] - target[source]) <= 4 * 32


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(df).count() == 0
    assert [r.taken for r in mix_sources(spark.createDataFrame([(1, None, None)], df.schema)).collect()] == [0]
