"""Context-triggered piecewise hashes of whole texts.

A rolling hash over the last bytes decides where a chunk ends, so an edit
changes only the chunks around it. Each chunk gives one character of a
signature. Two signatures of the same chunk size, or of neighbouring ones,
are compared by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.llm.textarrays import BYTE_VALUES, mix, slices, text_array, utf8

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
WINDOW, LENGTH = 7, 64


def fingerprints(texts: pa.Array) -> list[str]:
    """``size:signature:signature`` of each text, for chunks of about 2^size and 2^(size+1) bytes."""
    data, offsets = utf8(texts)
    values = BYTE_VALUES[data]
    rolling = np.zeros(len(data), np.uint64)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for k in range(WINDOW):
        rolling[k:] += np.where(place[k:] >= k, values[:max(0, len(data) - k)], np.uint64(0)) * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    rolling = mix(rolling)
    out = []
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        level, both = _signature_ends(rolling[at:end], end - at)
        out.append(":".join([str(level), *(_characters(values[at:end], np.append(0, ends)) for ends in both)]))
    return out


def _signature_ends(rolling: np.ndarray, size: int) -> tuple[int, list[np.ndarray]]:
    """The chunk size that gives half the full length at least, and the ends of its chunks and of those twice as large."""
    level = max(0, int(np.ceil(np.log2(max(size, 1) / LENGTH))))
    while True:
        ends = np.flatnonzero((rolling & np.uint64((1 << level) - 1)) == 0) + 1
        if len(ends) >= LENGTH // 2 or level == 0:
            break
        level -= 1
    larger = ends[(rolling[ends - 1] & np.uint64((2 << level) - 1)) == 0]
    return level, [e if size == 0 or len(e) and e[-1] == size else np.append(e, size) for e in (ends, larger)]


def _characters(values: np.ndarray, cuts: np.ndarray) -> str:
    """A character for the content of each chunk."""
    if len(cuts) < 2:
        return ""
    place = np.arange(len(values)) - np.repeat(cuts[:-1], np.diff(cuts))
    chunk = np.add.reduceat(mix(values + place.astype(np.uint64)), cuts[:-1])
    return ALPHABET[(mix(chunk) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, by whole-row bit operations."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for c in b:
        hit = row & where.get(c, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def likeness(a: str | None, b: str | None) -> float:
    """From 0 to 1: equal fingerprints have 1, those of chunk sizes too far apart 0."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    (level_a, *own_a), (level_b, *own_b) = a.split(":"), b.split(":")
    pairs = {0: [(0, 0), (1, 1)], 1: [(0, 1)], -1: [(1, 0)]}.get(int(level_a) - int(level_b), [])
    # The edit distance of insertions and deletions is what both have beyond a common subsequence.
    return max((2 * common_length(own_a[i], own_b[j]) / max(1, len(own_a[i]) + len(own_b[j])) for i, j in pairs), default=0.0)


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column named as a key, in the column named as its value.

    A null text has that of an empty one; columns of the new names are replaced, and equal texts have equal fingerprints.
    """
    names = [n for n in docs.columns if n not in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns)), 1 << 20):
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(pa.array(fingerprints(text_array(batch.column(c))), pa.string()) for c in columns)],
                                             [*names, *columns.values()])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[n] for n in names), *(T.StructField(n, T.StringType()) for n in columns.values())]))


def _likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def likeness_of(a: str | Column, b: str | Column) -> Column:
    """``likeness`` of two fingerprint columns."""
    return F.pandas_udf(_likenesses, "double")(a, b)
