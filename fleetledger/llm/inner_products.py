"""The highest inner products of given vectors with all others, exactly.

Vectors stand in blocks by descending length. All are rotated so that their
first components hold most of what the longest ones have in common; the
product of these components plus that of the lengths of the rest bounds a
score from above. What a query found among the longest vectors tells which
blocks it can skip, and within a block which vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored
from fleetledger.llm.vector_blocks import (Best, block_count, compare, is_finite_vector, spans, whole_products,
                                           whole_rows)

#: Of the longest vectors, so many set each query's first limit and the rotation.
LONGEST = 2000
#: Rounding of a bound, as a part of the product of both lengths.
SLACK = 1e-9


class Rotated(NamedTuple):
    """Vectors with their ids, first rotated components, and lengths of the whole and of the rest."""

    ids: np.ndarray
    vectors: np.ndarray
    leading: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    def take(self, at: np.ndarray | slice) -> Rotated:
        return Rotated(*(x[at] for x in self))


def rotated(table: pa.Table | pa.RecordBatch, scale: int, axes: np.ndarray) -> Rotated:
    """``axes`` holds orthonormal columns, the leading ones; the rest of a vector is what they leave of its length."""
    vectors = whole_rows(table.column("vector"), scale, len(axes))
    leading, length = vectors @ axes, np.linalg.norm(vectors, axis=1)
    rest = np.sqrt(np.maximum(0, length ** 2 - (leading ** 2).sum(axis=1)) + SLACK * length ** 2)
    return Rotated(table.column("id").to_numpy(), vectors, leading, length, rest)


def search(queries: Rotated, rows: Rotated, k: int, least: np.ndarray | None = None) -> Best:
    """The ``k`` best rows of each query, given rows by descending length and what scores a query needs at least."""
    best, own = Best(len(queries.ids), k, least), np.arange(len(queries.ids))[:, None]
    for span in spans(len(rows.ids)):
        part = rows.take(span)
        limit = best.least[:, None].astype(np.float64)
        slack = SLACK * queries.length[:, None] * part.length + 1
        if (queries.length * part.length[0] + slack[:, 0] < limit[:, 0]).all():
            break
        bound = queries.leading @ part.leading.T + queries.rest[:, None] * part.rest + slack
        part = part.take((bound >= limit).any(axis=0))
        best.add(np.where(part.ids == queries.ids[:, None], -1, own), whole_products(queries.vectors, part.vectors), part.ids)
    return best


def _lengths(scale: int, width: int):
    def run(batches):
        for batch in batches:
            length = np.linalg.norm(whole_rows(batch.column("vector"), scale, width), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(length)], [*batch.schema.names, "length"])
    return run


def _visits(longest: Rotated, axes: np.ndarray, scale: int, k: int, blocks: list[tuple[int, float]]):
    """A row of each query for every block whose vectors are long enough to matter, with the least score it needs."""
    numbers, lengths = np.array([b for b, _ in blocks], np.int32), np.array([x for _, x in blocks])

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                queries = rotated(part, scale, axes)
                least = search(queries, longest, k).least
                query, block = np.nonzero(queries.length[:, None] * lengths * (1 + SLACK) + 1 >= least[:, None].astype(np.float64))
                rows = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(numbers[block]), pa.array(least[query])],
                                                 [*part.schema.names, "block", "least"])
    return run


def highest_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest inner product with each row that ``queries`` selects.

    Each component x first becomes ``floor(scale * x)``, so scores are whole numbers and exact; a score that no long holds
    becomes the nearest long. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Rows without an id take no part, nor do vectors that are null or hold nulls or non-finite numbers. A vector shorter
    than the longest one ends in zeros. Rows that share an id are candidates each, but never for a query of that id, which
    is asked once, with the smallest of its vectors. Other columns are ignored. At most ``LONGEST`` vectors and a length
    for each block of rows pass through the driver.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_column).isNotNull() & is_finite_vector(vector_column))
    vector = F.col(vector_column).alias("vector")
    sizes = usable.agg(F.count("*").alias("rows"), F.max(F.size(vector_column)).alias("width")).first()
    width, blocks = max(1, sizes.width or 0), block_count(sizes.rows, spark.sparkContext.defaultParallelism)

    rows = usable.select(F.col(id_column).cast("long").alias("id"), vector)
    kind = rows.schema["vector"].dataType.simpleString()
    rows = rows.mapInArrow(_lengths(scale, width), f"id long, vector {kind}, length double")
    rows = stored(rows.repartitionByRange(blocks, F.desc("length"), "id").withColumn("block", F.spark_partition_id()), "vectors")
    longest_of = rows.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()
    longest = rows.where(F.col("block") == (longest_of[0].block if longest_of else 0)).limit(LONGEST).select("id", "vector").toArrow()
    sample = whole_rows(longest["vector"], scale, width)
    axes = np.linalg.svd(sample.T @ sample)[0][:, :max(1, width // 4)]
    longest = rotated(longest, scale, axes)
    longest = longest.take(np.argsort(-longest.length, kind="stable"))

    asked = usable.where(queries).groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(vector_column).alias("vector"))
    asked = asked.mapInArrow(_visits(longest, axes, scale, k, [(r.block, r.length) for r in longest_of]),
                             f"id long, vector {kind}, block int, least long")

    def prepare(table: pa.Table) -> Rotated:
        found = rotated(table, scale, axes)
        return found.take(np.argsort(-found.length, kind="stable"))

    def answer(base: Rotated, part: pa.RecordBatch) -> pa.RecordBatch:
        found = rotated(part, scale, axes)
        best = search(found, base, k, part.column("least").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(found.ids[best.groups]), pa.array(best.ids), pa.array(best.scores)],
                                          ["query_id", "vec_id", "score"])

    found = compare(rows.select("block", "id", "vector"), asked, prepare, answer, "query_id long, vec_id long, score long", blocks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
