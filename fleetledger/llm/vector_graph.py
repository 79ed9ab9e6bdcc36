"""Near-duplicate vectors by a robust-pruned neighbour graph.

Vectors go to the shards of their nearest centres, so neighbouring shards
overlap. Each shard builds a graph in which a vector keeps near neighbours
that no kept one hides; a vector's lists from all its shards are united. Every
vector then searches the graph of its shards from the medoid, greedily, and
expands from all it finds within the range. A link is counted in the first of
the shards that both its vectors belong to. Similarities are computed in
double precision, so no link below the threshold is ever reported. A sample of
vectors is compared with all others to measure how many links were found.
"""

from __future__ import annotations

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.components import components
from fleetledger.llm.tables import stored

CANDIDATES, DEGREE, ALPHA, POOL = 48, 16, 1.2, 24
#: Share of the weakest links whose vectors must have a shard in common; vectors compared with all others, and the share of their links to be found.
IN_COMMON, AUDITED, LEAST_RECALL = 0.99, 1000, 0.9


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means over a sample, from evenly spaced first centres."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-300), centres)
    return centres


def needed_overlap(sample: np.ndarray, centres: np.ndarray, threshold: float, least: int) -> int:
    """How many nearest shards a vector must join so that it shares one with nearly every neighbour just within the threshold.

    The neighbours lie in random directions from the vectors of the sample. More shards need a larger overlap.
    """
    sample = sample[:2000]
    away = np.random.default_rng(0).normal(size=sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    others = threshold * sample + np.sqrt(max(0.0, 1 - threshold ** 2)) * away
    ranks = [np.argsort(np.argsort(-x @ centres.T, axis=1, kind="stable"), axis=1) for x in (sample, others)]
    needed = np.sort(np.maximum(*ranks).min(axis=1) + 1)
    return max(min(least, len(centres)), int(needed[int(np.ceil(IN_COMMON * len(needed))) - 1]))


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """For each vector, near neighbours of which none is much closer to one kept before it."""
    out, most = [], min(CANDIDATES, len(vectors) - 1)
    for first in range(0, len(vectors), 1024):
        near = vectors[first:first + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(first, first + len(near))] = -2
        top = np.argpartition(-near, most - 1, axis=1)[:, :most] if most > 0 else np.empty((len(near), 0), np.int64)
        for row, found in zip(near, top):
            found = found[np.argsort(-row[found], kind="stable")]
            away = np.sqrt(np.maximum(0, 2 - 2 * row[found]))
            between = np.sqrt(np.maximum(0, 2 - 2 * vectors[found] @ vectors[found].T))
            open_, kept = np.ones(len(found), bool), []
            while open_.any() and len(kept) < DEGREE:
                k = int(open_.argmax())
                kept.append(found[k])
                open_ &= ALPHA * between[k] > away
                open_[k] = False
            out.append(np.array(kept, np.int64))
    return out


def range_search(query: np.ndarray, vectors: np.ndarray, graph: list[np.ndarray], starts: list[int], least: float) -> np.ndarray:
    """Vectors of at least the given cosine that a greedy search reaches, expanding from each of them."""
    seen, near = np.zeros(len(vectors), bool), np.full(len(vectors), -2.0)
    new, done = np.array(starts), np.zeros(len(vectors), bool)
    pool = np.empty(0, np.int64)
    while True:
        seen[new] = True
        near[new] = vectors[new] @ query
        pool = np.concatenate([pool, new])
        inside = pool[near[pool] >= least]
        if len(pool) > POOL:
            pool = np.union1d(pool[np.argpartition(-near[pool], POOL)[:POOL]], inside)
        waiting = pool[~done[pool]]
        if not len(waiting):
            return np.flatnonzero(near >= least)
        # All that is in range expands at once, otherwise the nearest vector.
        expand = waiting[near[waiting] >= least]
        expand = expand if len(expand) else waiting[[near[waiting].argmax()]]
        done[expand] = True
        new = np.unique(np.concatenate([graph[i] for i in expand]))
        new = new[~seen[new]] if len(new) else new.astype(np.int64)


def _assigned(centres, overlap: int, names: list[str]):
    """A row for each of a vector's nearest shards, with the list of them all."""
    def run(batches):
        for batch in batches:
            if len(batch):
                near = unit_rows(batch.column("embedding")) @ centres.value.T
                top = np.argsort(-near, axis=1, kind="stable")[:, :overlap]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), top.shape[1])))
                shards = pa.array(list(np.repeat(top, top.shape[1], axis=0)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(top.ravel(), pa.int32()), shards], [*names, "shard", "shards"])
    return run


def _graph_of_shard(key, table):
    ids = table.column("id").to_numpy()
    graph = pruned_graph(unit_rows(table.column("embedding")))
    return pa.table({"id": ids, "near": pa.array([ids[x] for x in graph], pa.list_(pa.int64()))})


def _links_to_all(queries, least: float):
    """Links of the given vectors to those of a partition."""
    def run(batches):
        ids, vectors = queries.value
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                linked = (vectors @ unit_rows(part.column("embedding")).T >= least) & (ids[:, None] != part.column("id").to_numpy())
                counts += linked @ part.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["id", "links"])
    return run


def found_share(distinct: DataFrame, counts: DataFrame, ids: np.ndarray, vectors: np.ndarray, threshold: float) -> float:
    """The share of the given vectors' links, by comparison with all vectors of ``distinct``, that ``counts`` holds; 1 without links."""
    queries = distinct.sparkSession.sparkContext.broadcast((ids, vectors))
    links = (distinct.select("id", "copies", "embedding").mapInArrow(_links_to_all(queries, threshold), "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")).where("links > 0"))
    both = links.join(counts, "id", "left").agg(F.sum(F.least("links", F.coalesce("n", F.lit(0)))).alias("found"), F.sum("links").alias("links")).first()
    return both.found / both.links if both.links else 1.0


def _searched(least: float):
    """Counts and groups of the links between a block of queries and a block of the shard."""
    def run(key, table):
        table = table.sort_by("id")
        base = table.filter(table.column("block").combine_chunks().to_numpy() == key[1].as_py()) if len(table) else table
        asked = np.flatnonzero(table.column("block").to_numpy() == key[2].as_py())
        ids, base_ids = table.column("id").to_numpy(), base.column("id").to_numpy()
        if not len(base):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        all_vectors = unit_rows(table.column("embedding"))
        vectors = unit_rows(base.column("embedding"))
        copies = base.column("copies").to_numpy()
        all_shards, shards = (x.column("shards").combine_chunks().flatten().to_numpy().reshape(len(x), -1) for x in (table, base))
        graph = []
        for row in base.column("near"):
            near = row.values.to_numpy()
            at = np.minimum(np.searchsorted(base_ids, near), len(base_ids) - 1)
            graph.append(np.unique(at[base_ids[at] == near]))
        medoid = int((vectors @ vectors.mean(axis=0)).argmax())
        above = {int(i): int(i) for i in ids}

        def top(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        counts = np.zeros(len(ids), np.int64)
        for i in asked.tolist():
            own = int(np.searchsorted(base_ids, ids[i]))
            own = [own] if own < len(base_ids) and base_ids[own] == ids[i] else []
            found = range_search(all_vectors[i], vectors, graph, [*{medoid, *own}], least)
            found = found[base_ids[found] != ids[i]]
            # Other shards that hold both vectors find the link too.
            common = (shards[found][:, :, None] == all_shards[i]).any(axis=2)
            first = np.where(common, shards[found], np.iinfo(np.int32).max).min(axis=1)
            counts[i] = copies[found[first == key[0].as_py()]].sum()
            for x in {top(int(y)) for y in base_ids[found].tolist()}:
                low, high = sorted((top(int(ids[i])), x))
                above[high] = low
        return pa.table({"a": ids, "b": pa.array([top(int(i)) for i in ids.tolist()], pa.int64()), "n": counts})
    return run


def near_duplicate_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9,
                           shard_rows: int = 1000, overlap: int = 3, sample_rows: int = 20_000, most_rows: int = 6000) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``.

    Returns a row for each vector: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (the smallest
    id that links reach, its own included) and ``kept`` (whether that is its own). Ids are unique longs; other columns are
    ignored. A vector that is null, empty, zero, of another length than most, or that holds a null or non-finite number
    links with nothing.

    Centres are fitted on the ``sample_rows`` vectors of lowest id hash; every vector is indexed and searched. Equal
    vectors are indexed once. A vector joins at least ``overlap`` shards, and more where linked vectors would else often
    have none in common. A shard above ``most_rows`` is split into blocks that are searched in pairs.

    The 1000 distinct vectors of lowest id hash are compared with all others; a warning tells if the search found less than
    90 % of their links.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("embedding"))
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    lengths = rows.where(usable).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if lengths is None:
        return plain
    rows = rows.withColumn("hash", F.when(usable & (F.size("embedding") == lengths.n), F.xxhash64("embedding")))
    distinct = stored(rows.where("hash is not null").groupBy("hash").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                                                        F.min_by("embedding", "vec_id").alias("embedding")), "vectors")
    total = distinct.count()
    # Hashes spread evenly: a fifth more than the sample's share of them is enough, so no task sends more than its part.
    highest = int((min(1.0, 1.2 * sample_rows / max(total, 1)) * 2 - 1) * 2.0 ** 63)
    near = distinct.where(F.xxhash64("id") <= min(highest, 2 ** 63 - 1))
    sample = near.orderBy(F.xxhash64("id")).limit(sample_rows).select("id", "embedding").toArrow()
    sample_ids, sample = sample.column("id").to_numpy(), unit_rows(sample.column("embedding"))
    centres = fit_centres(sample, min(4096, -(-total // shard_rows)))
    overlap = needed_overlap(sample, centres, threshold, overlap)
    centres = spark.sparkContext.broadcast(centres)

    names = ["id", "copies", "embedding"]
    members = distinct.select(*names).mapInArrow(_assigned(centres, overlap, names), "id long, copies long, embedding array<double>, shard int, shards array<int>")
    sizes = members.groupBy("shard").agg(F.ceil(F.count("*") / most_rows).cast("int").alias("blocks"))
    members = stored(members.join(F.broadcast(sizes), "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "members")
    graph = (members.select("shard", "block", "id", "embedding").groupBy("shard", "block").applyInArrow(_graph_of_shard, "id long, near array<long>")
             .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    # Block x asks block y: a row goes to all pairs that hold its block, once if it is both.
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.array_distinct(F.concat(F.transform(blocks, lambda o: F.struct(F.col("block").alias("y"), o.cast("int").alias("x"))),
                                      F.transform(blocks, lambda o: F.struct(o.cast("int").alias("y"), F.col("block").alias("x")))))
    found = stored(members.join(graph, "id").withColumn("pair", F.explode(pairs)).select("*", "pair.y", "pair.x").drop("pair", "blocks")
                   .groupBy("shard", "y", "x").applyInArrow(_searched(threshold), "a long, b long, n long"), "found")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    share = found_share(distinct, counts, sample_ids[:AUDITED], sample[:AUDITED], threshold)
    if share < LEAST_RECALL:
        warnings.warn(f"the vector search found only {share:.1%} of the links of {min(AUDITED, total)} vectors", stacklevel=2)
    groups = components(found)
    firsts = (distinct.join(counts, "id", "left").join(groups, "id", "left")
              .select("hash", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    rows = rows.select("vec_id", F.coalesce("hash", F.xxhash64("vec_id")).alias("hash"), F.col("hash").isNotNull().alias("usable"))
    linked = rows.join(firsts, "hash", "left")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return linked.select("vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
