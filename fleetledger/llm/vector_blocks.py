"""Comparing many query vectors with all vectors of a table, one block of rows at a time.

Rows are dealt to blocks that fit in a task; a copy of each query goes to the
blocks it has to see. Within a task the rows of a block come first and stay,
and the queries stream past them, so neither has to fit in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a block: at most so many, and no fewer to keep more cores busy.
MOST_ROWS, LEAST_ROWS = 200_000, 2_000
#: Queries compared at a time, and the most rows they are compared with at a time.
QUERIES, ROWS = 64, 4096
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Whole numbers up to here are exact in double precision.
EXACT = 2.0 ** 53


def is_finite_vector(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite numbers."""
    parts = F.col(vector).cast("array<double>")
    return F.coalesce(F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def block_count(rows: int, cores: int) -> int:
    return max(1, -(-rows // MOST_ROWS), min(-(-rows // LEAST_ROWS), cores))


def whole_rows(vectors: pa.Array | pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row a vector; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``; those that no long holds become the nearest long."""
    if not len(a) or not len(b):
        return np.empty((len(a), len(b)), np.int64)
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    exact = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(exact[0] @ exact[1].T, LOWEST, HIGHEST).astype(np.int64)


class Best:
    """The ``k`` highest scores of each group so far, ties to the smaller id."""

    def __init__(self, groups: int, k: int, least: np.ndarray | None = None):
        self.k = k
        self.least = np.full(groups, LOWEST) if least is None else least.copy()
        self.last_id = np.full(groups, HIGHEST)
        self.groups = self.scores = self.ids = np.empty(0, np.int64)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a table of scores, a column for each id; ``groups`` names the group of each score, -1 for none."""
        least = self.least[groups]
        row, column = np.nonzero((groups >= 0) & ((scores > least) | ((scores == least) & (ids <= self.last_id[groups]))))
        if not len(row):
            return
        groups = np.concatenate([self.groups, groups[row, column]])
        scores = np.concatenate([self.scores, scores[row, column]])
        ids = np.concatenate([self.ids, ids[column]])
        order = np.lexsort((ids, ~scores, groups))
        groups = groups[order]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        order, groups, rank = order[rank < self.k], groups[rank < self.k], rank[rank < self.k]
        self.groups, self.scores, self.ids = groups, scores[order], ids[order]
        full = rank == self.k - 1
        self.least[groups[full]], self.last_id[groups[full]] = self.scores[full], self.ids[full]


def spans(count: int, first: int = 64) -> Iterator[slice]:
    """Slices that grow up to ``ROWS``: the first few rows set the limits that most others then miss."""
    start = 0
    while start < count:
        yield slice(start, start + first)
        start, first = start + first, min(2 * first, ROWS)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of one block that hold either rows or queries."""
    block, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield int(block[start]), bool(asks[start]), batch.slice(start, end - start)


def compare(rows: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], object],
            answer: Callable[[object, pa.RecordBatch], pa.RecordBatch], schema: str, blocks: int) -> DataFrame:
    """Let ``answer`` compare slices of ``queries`` with what ``prepare`` makes of all ``rows`` of the same ``block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, ready = None, [], None
        for batch in batches:
            for block, asks, part in _runs(batch) if len(batch) else ():
                if block != now:
                    now, parts, ready = block, [], None
                if not asks:
                    parts.append(part)
                elif parts:
                    ready = ready or prepare(pa.Table.from_batches(parts))
                    for start in range(0, len(part), QUERIES):
                        yield answer(ready, part.slice(start, QUERIES))

    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
