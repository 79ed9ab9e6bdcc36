"""Helpers for combining small aggregate results without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row aggregates with disjoint columns into one row.

    The frames are stacked with ``unionByName`` (missing columns NULL) and
    each column takes its only non-NULL value, so no join, and no
    cartesian product, is planned.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = []
    for f in frames:
        for c in f.columns:
            if c not in columns:
                columns.append(c)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str],
                              spread_by: list[str], salt_buckets: int = 4096) -> DataFrame:
    """Left join whose NULL first keys are spread instead of piled up.

    Rows whose first join key is NULL (sentinels such as walk-in
    reservations or missing vehicles are nulled first) can never match,
    but a shuffled join would hash them all to one partition. Their key is
    replaced by a negative salt, derived deterministically from the columns
    ``spread_by`` so a recomputed task sends rows to the same place; ids are
    never negative, so salted rows still match nothing. Name columns that
    tell rows apart and are read anyway: any other would have to be scanned
    for the salt alone. The join stays a single pass over the left side.
    """
    first = left_keys[0]
    salt = -(F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salt_buckets)) + 1)
    salted = left.withColumn("_join_key", F.coalesce(F.col(first), salt.cast(left.schema[first].dataType)))
    cond = salted["_join_key"] == right[right_keys[0]]
    for lk, rk in zip(left_keys[1:], right_keys[1:]):
        cond = cond & (salted[lk] == right[rk])
    return salted.join(right, cond, "left").drop("_join_key")
