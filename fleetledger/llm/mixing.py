"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents stand in a random order that is the same in every
run, and the row of their words is cut into blocks of equal length. Points
of a golden-ratio sequence, which fill the unit interval evenly however many
there are, pick the source of each slot of the mix; the slots of a source
take its blocks in turn, and start again after the last.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored

#: Words are what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A prime and about its golden section: multiples of the one modulo the other are the points.
MODULUS, STEP = 2147483647, 1327217884
CHUNK = 1 << 16


def targets(sizes: dict[str | None, int], weights: tuple[int, ...], most_repeats: int) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, with no source above ``most_repeats`` times its size.

    Sources take the weights in turn, by code point with null last. What a source can't take goes to the others
    by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, found, free = float(sum(sizes.values())), {}, order
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if rest * weight[s] / total >= most_repeats * sizes[s]]
        if not full:
            return found | {s: rest * weight[s] / total for s in free}
        found |= {s: float(most_repeats * sizes[s]) for s in full}
        rest -= sum(found[s] for s in full)
        free = [s for s in free if s not in found]
    return found


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, block: int = 32, seed: int = 7) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    The mix is as long as all documents together and shares its words among the sources as ``targets`` has it. A
    document is taken at most ``most_repeats`` times. Returns ``doc_id``, ``size`` (words of the text, 0 for a null
    one), ``source``, ``source_size``, ``target`` (of the source) and ``taken`` (words, repeats counted). A source
    comes within a few blocks of ``block`` words of its target. Documents of null source are a source of their own;
    other columns are ignored. The sums of each source reach the driver, no other rows do.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                               F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(sizes, weights, most_repeats)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = {s: max(1, -(-sizes[s] // block)) for s in order}
    slots = {s: wanted[s] * blocks[s] / sizes[s] if sizes[s] else 0.0 for s in order}
    total = max(1, round(sum(slots.values())))
    plan = spark.createDataFrame([(i, s, sizes[s], wanted[s], blocks[s]) for i, s in enumerate(order)],
                                 "source_no int, source string, source_size long, target double, blocks long")
    sized = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    # Where each document begins in its source's shuffled row of words: sums by hash range, then within a range.
    mixed = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.withColumn("at", mixed).withColumn("range", F.shiftright("at", 50))
    before = placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    before = before.select("source_no", "range", (F.sum("words").over(Window.partitionBy("source_no").orderBy("range")) - F.col("words")).alias("before"))
    inside = Window.partitionBy("source_no", "range").orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (placed.withColumn("end", F.sum("size").over(inside)).join(before, ["source_no", "range"])
              .withColumn("end", F.col("end") + F.col("before")).withColumn("start", F.col("end") - F.col("size")))

    # Block b of a source holds the words from b * size / blocks, rounded down, to the next block's first.
    first = F.expr("((start + 1) * blocks - 1) div source_size")
    last = F.expr("(end * blocks - 1) div source_size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).select(
        "doc_id", "source_no", "block",
        (F.least("end", F.expr("((block + 1) * source_size) div blocks")) - F.greatest("start", F.expr("(block * source_size) div blocks"))).alias("words"))

    # The source of each slot, and the slot's rank among those of its source.
    edges, filled = [0.0], []
    for i, s in enumerate(order):
        if slots[s] > 0:
            filled.append(i)
            edges.append(edges[-1] + slots[s] / sum(slots.values()) * MODULUS)
    schedule = spark.range(total).withColumn("point", (F.pmod("id", F.lit(MODULUS)) * STEP % MODULUS).cast("double"))
    schedule = Bucketizer(splits=[-1.0, *edges[:max(1, len(filled))], float("inf")], inputCol="point", outputCol="bucket").transform(schedule)
    numbers = F.array(*[F.lit(i) for i in filled]) if filled else F.array(F.lit(-1))
    schedule = schedule.select("id", F.get(numbers, F.col("bucket").cast("int") - 1).alias("source_no"), F.expr(f"id div {CHUNK}").alias("chunk"))
    earlier = schedule.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    earlier = earlier.select("source_no", "chunk", (F.sum("n").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("n")).alias("earlier"))
    ranked = (schedule.withColumn("rank", F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("id")) - 1)
              .join(earlier, ["source_no", "chunk"]).join(F.broadcast(plan.select("source_no", "blocks")), "source_no")
              .withColumn("rank", F.col("rank") + F.col("earlier")).where(F.col("rank") < F.col("blocks") * most_repeats))
    uses = ranked.groupBy("source_no", F.expr("rank % blocks").alias("block")).agg(F.count("*").alias("uses"))

    taken = pieces.join(uses, ["source_no", "block"]).groupBy("doc_id").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return sized.join(taken, "doc_id", "left").select("doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
