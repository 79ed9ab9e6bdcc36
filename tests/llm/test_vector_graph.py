"""The graph search against all pairs."""

import numpy as np

from fleetledger.llm.vector_graph import found_share, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, threshold=0.9):
    ids = sorted(vectors)
    m = np.array([vectors[i] for i in ids], np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    linked = m @ m.T >= threshold
    label = np.array(ids)
    while True:
        new = np.where(linked, label, max(ids) + 1).min(axis=1)
        if (new == label).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}
        label = new


def test_all_links_of_groups_and_copies(spark):
    rng = np.random.default_rng(3)
    rows = {}
    for size in (1, 2, 3, 30, 400, 1):
        centre = rng.normal(size=16)
        for _ in range(size):
            rows[len(rows) + 5] = centre + rng.normal(size=16) * 0.2 * np.linalg.norm(centre) / 4
    rows |= {1000 + i: rng.normal(size=16) for i in range(600)} | {2000 + i: rows[5] for i in range(50)}
    data = [(int(i), [float(x) for x in v], None) for i, v in rows.items()]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] + [1.0] * 15), (9005, [float("nan")] + [1.0] * 15), (9006, [float("inf")] * 16), (9007, [1.0])]
    df = spark.createDataFrame(data + [(i, v, 1) for i, v in odd], SCHEMA).selectExpr("*", "1 as hash", "2 as shard")
    got = {r.vec_id: r for r in near_duplicate_vectors(df, shard_rows=100, most_rows=150).collect()}
    expected = brute_force(rows)
    assert len(got) == len(rows) + len(odd) and all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    links = sum(n for n, _ in expected.values())
    assert all(got[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(got[i].n_links for i in rows) >= 0.98 * links
    assert np.mean([got[i].component_id == c for i, (_, c) in expected.items()]) > 0.99
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_between_many_shards(spark):
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(rng.normal(size=(3000, 64)))
    away = rng.normal(size=first.shape)
    away = unit(away - (away * first).sum(axis=1, keepdims=True) * first)
    cosine = rng.uniform(0.902, 0.91, size=(3000, 1))
    vectors = np.vstack([first, cosine * first + np.sqrt(1 - cosine ** 2) * away])
    df = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], SCHEMA)
    links = np.array([r.n_links for r in near_duplicate_vectors(df, shard_rows=60).orderBy("vec_id").collect()])
    assert links.max() == 1 and links.mean() >= 0.98


def test_share_of_links_found(spark):
    vectors = np.array([[1.0, 0.0], [1.0, 0.1], [1.0, 0.2], [0.0, 1.0]])
    distinct = spark.createDataFrame([(i, 1 + (i == 2), v.tolist()) for i, v in enumerate(vectors)], "id long, copies long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    share = lambda rows: found_share(distinct, spark.createDataFrame(rows, "id long, n long"), np.arange(4), unit, 0.9)
    assert share([(0, 3), (1, 3), (2, 2), (3, 0)]) == 1 and share([(0, 2), (1, 2)]) == 0.5
