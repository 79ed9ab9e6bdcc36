"""Hard negatives: rows of another label that score close to, but below, an anchor's positives.

The upper limits of an anchor's positives cut the scores into slots without
overlap. Each block of rows keeps the best few of every slot, and so does the
merge of all blocks. A positive's negatives are then the best of its own slot
and all lower ones, down to its lower limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored
from fleetledger.llm.vector_blocks import LOWEST, Best, block_count, compare, is_finite_vector, spans, whole_products, whole_rows


def score_limits(scores: list[list[int]], positives: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that ``low`` and ``high`` percent of each positive's score allow, by descending score.

    Rows with fewer positives end in limits that nothing meets.
    """
    least, most = np.zeros((len(scores), positives), np.int64), np.full((len(scores), positives), LOWEST)
    for i, row in enumerate(scores):
        least[i, :len(row)] = [-(-low * x // 100) for x in row]
        most[i, :len(row)] = [high * x // 100 for x in row]
    return least, most


def slots_of(scores: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The slot of each score, numbered through all rows; -1 above a row's slots or below what its slot's positives allow."""
    slot = np.full(scores.shape, -1)
    for limit in most.T:
        slot += (scores <= limit[:, None]) & (limit[:, None] > LOWEST)
    row = np.arange(len(scores))[:, None]
    return np.where((slot >= 0) & (scores >= least[row, slot]), row * most.shape[1] + slot, -1)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """For each row that ``anchors`` selects and each of its positives, the highest-scoring rows of other labels within limits.

    A score is the inner product with the anchor after each component x became ``floor(scale * x)``; higher ones come first,
    ties by the smaller id. An anchor's positives are its first ``positives`` other rows of the same label. Their negatives
    score from ``low`` to ``high`` percent of the positive's score; the first ``negatives`` are returned as ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``. A positive without any has
    no rows.

    Labels are whole numbers. Rows without an id or a label take no part, nor do vectors that are null or hold nulls or
    non-finite numbers. A vector shorter than the longest one ends in zeros. Rows that share an id count each, but never for
    an anchor of that id, which is asked once, with the smallest of its labels and vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_finite_vector(vector_column))
    sizes = usable.agg(F.count("*").alias("rows"), F.max(F.size(vector_column)).alias("width")).first()
    width, blocks = max(1, sizes.width or 0), block_count(sizes.rows, spark.sparkContext.defaultParallelism)
    named = [F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")]
    rows = usable.select(*named).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = usable.where(anchors).select(*named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def prepare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = table.sort_by("id")
        return table["id"].to_numpy(), table["label"].to_numpy(), whole_rows(table["vector"], scale, width)

    def best_of(base, part: pa.RecordBatch, best: Best, groups_of) -> Best:
        """Compare all rows of the block; ``groups_of`` gives the groups of scores whose rows have the same label, or another."""
        ids, labels, found = base
        own, label, queries = (part.column("id").to_numpy()[:, None], part.column("label").to_numpy()[:, None],
                               whole_rows(part.column("vector"), scale, width))
        for span in spans(len(ids)):
            scores = whole_products(queries, found[span])
            best.add(np.where(ids[span] == own, -1, groups_of(scores, labels[span] == label)), scores, ids[span])
        return best

    def same_label(base, part: pa.RecordBatch) -> pa.RecordBatch:
        own = np.arange(len(part))[:, None]
        best = best_of(base, part, Best(len(part), positives), lambda scores, same: np.where(same, own, -1))
        return pa.RecordBatch.from_arrays([part.column("id").take(pa.array(best.groups)), pa.array(best.ids), pa.array(best.scores)],
                                          ["anchor_id", "positive_id", "positive_score"])

    def other_labels(base, part: pa.RecordBatch) -> pa.RecordBatch:
        limits = score_limits(part.column("scores").to_pylist(), positives, low, high)
        best = best_of(base, part, Best(len(part) * positives, negatives), lambda scores, same: np.where(same, -1, slots_of(scores, *limits)))
        anchor, slot = np.divmod(best.groups, positives)
        return pa.RecordBatch.from_arrays([part.column("id").take(pa.array(anchor)), pa.array(slot), pa.array(best.ids), pa.array(best.scores)],
                                          ["anchor_id", "slot", "negative_id", "negative_score"])

    def first(found: DataFrame, most: int, group: list[str], score: str, row_id: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    found = compare(rows, asked.select("*", everywhere), prepare, same_label, "anchor_id long, positive_id long, positive_score long", blocks)
    chosen = stored(first(found, positives, ["anchor_id"], "positive_score", "positive_id").withColumnRenamed("rank", "place"), "positives")
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.reverse(F.array_sort(F.collect_list("positive_score"))).alias("scores"))
    found = compare(rows, asked.join(scores, "id").select("*", everywhere), prepare, other_labels,
                    "anchor_id long, slot long, negative_id long, negative_score long", blocks)
    slots = first(found, negatives, ["anchor_id", "slot"], "negative_score", "negative_id").drop("rank")
    near = chosen.join(slots, "anchor_id").where((F.col("slot") >= F.col("place") - 1) & (low * F.col("positive_score") <= 100 * F.col("negative_score")))
    return first(near, negatives, ["anchor_id", "place"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
