"""What each of several filters removes, in every order they can be applied in.

Documents are counted by which filters they fail. A matrix of these failures
and one of each filter's place in every order are combined by the minimum of
their sums: the step at which an order removes such a document. Counts added
up by these steps give what each filter removes, finds already gone, and costs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored

COLUMNS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge a text by itself: too short (A), repetitive (B), shouting (C) or with code-like signs (D)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return {"A": counts.n < 200, "B": 100 * counts.distinct < 50 * counts.n, "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of the filters A to E each document fails, as bits of ``mask``, with its ``part`` (language), ``good`` and ``toxic``.

    E fails a text that a document of smaller id has too. A null text is an empty one, a null language an empty string. A
    document without an id is no one's earlier copy, nor has it one; of rows that share the smallest id of a text none
    fails. A document is good or toxic if any of its rows in ``labels`` says 1.
    """
    docs = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = text_failures(F.col("text"))
    mask = sum((F.when(failed[name], 1 << i).otherwise(0) for i, name in enumerate("ABCD")), F.lit(0))
    docs = stored(docs.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text"), mask.alias("mask")), "failures")
    firsts = docs.where("doc_id is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    says = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 16).otherwise(0)
    return (docs.join(firsts, ["text", "doc_id"], "left").join(says, "doc_id", "left")
            .select("part", (F.col("mask") + copy).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"),
                    F.coalesce("toxic", F.lit(False)).alias("toxic")))


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order (a row of filter numbers) removes documents that fail the filters of each mask.

    The number of filters stands for never.
    """
    filters = orders.shape[1]
    never = np.where(masks[:, None] >> np.arange(filters) & 1, 0, filters)
    places = np.argsort(orders, axis=1)
    return np.minimum((never[:, None, :] + places).min(axis=2), filters)


def audit_part(masks: np.ndarray, counts: np.ndarray, orders: np.ndarray) -> dict[str, np.ndarray]:
    """Tallies for each order and step; ``counts`` has a row for each mask: documents, good ones, toxic ones."""
    filters, steps = orders.shape[1], removal_steps(masks, orders)
    gone = np.zeros((counts.shape[1], len(orders), filters + 1), np.int64)
    np.add.at(gone, (slice(None), np.arange(len(orders)), steps), counts.T[:, :, None])
    removed = gone[0, :, :filters]
    fails = masks[:, None] >> np.arange(filters) & 1
    all_fails, only = counts[:, 0] @ fails, counts[:, 0] @ (fails * (fails.sum(axis=1) == 1)[:, None])
    by_filter = np.zeros(filters, np.int64)
    np.add.at(by_filter, orders, removed)
    return {"kept": counts[:, 0].sum() - removed.cumsum(axis=1), "removed": removed, "redundant": all_fails[orders] - removed,
            "unique_fails": only[orders], "good_lost": gone[1, :, :filters], "toxic_lost": gone[2, :, :filters], "shapley": by_filter[orders]}


def audit_filters(failures: DataFrame, names: str = "ABCDE", orders: Iterable[str] | None = None) -> DataFrame:
    """How the filters ``names`` interact within each ``part``, for every order of them or the given ``orders``.

    ``failures`` has a row a document: ``part``, ``mask`` (bit i: fails the i-th filter), ``good`` and ``toxic``. Returns,
    for each part, order and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (of those removed), and
    ``shapley``, what its filter removes over all orders together. An empty table has no parts and so no rows.

    Documents are first counted by part and mask, so a part is a group of at most ``2 ** len(names)`` rows.
    """
    orders = list(orders) if orders is not None else ["".join(x) for x in itertools.permutations(names)]
    numbers = np.array([[names.index(x) for x in order] for order in orders])

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = np.stack([table[x].to_numpy() for x in ("documents", "good", "toxic")], axis=1)
        tallies = audit_part(table["mask"].to_numpy().astype(np.int64), counts, numbers)
        size = numbers.size
        return pa.table({"part": pa.repeat(key[0], size), "filter_order": pa.array(np.repeat(orders, len(names)).tolist(), pa.string()),
                         "step": pa.array(np.tile(np.arange(1, len(names) + 1), len(orders)), pa.int32()),
                         **{name: pa.array(values.ravel(), pa.int64()) for name, values in tallies.items()}})

    counted = failures.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return counted.groupBy("part").applyInArrow(run, COLUMNS)
