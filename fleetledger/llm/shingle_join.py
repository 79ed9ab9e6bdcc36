"""Similarity join of documents on word shingles, by parity sketches.

A document's set holds the 64-bit hashes of its distinct shingles. Its
sketch spreads the hashes over as many parts as the size band has and keeps
the XOR of each part. An element that only one of two sets holds changes one
part, so the number of parts that differ is at most the size of the sets'
symmetric difference. Two sets whose Jaccard similarity reaches t differ in
at most (1 - t) / (1 + t) * (|A| + |B|) elements; by the pigeonhole
principle they then agree in one of the first so many parts and one more,
in any common order of the parts. Each set is looked up under just these
parts, those with rare shingles first, so that passages which many documents
share bring no candidates. Candidates are verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.components import components
from fleetledger.llm.tables import stored
from fleetledger.llm.textarrays import FOLDED_BYTE_VALUES, mix, slices, span_hashes, text_array, utf8, word_spans

#: Sets up to this size have a part for each shingle; each band above reaches to twice the size of the last.
WHOLE_SET = 256
#: Number of counters for shingle frequencies, as a power of two, and of the slices they are summed in.
COUNTER_BITS, COUNTER_SLICES = 18, 16
#: Bits of a lookup key that are shuffled. Few sets meet by chance under so many keys, and all that meet are verified.
KEY_BITS = 40
#: Bytes of text whose sets are built at a time.
SLICE = 1 << 20
#: Size of the bitmap of wanted documents, as a power of two.
SLOT_BITS = 26


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and the set sizes."""
    data, offsets = utf8(texts)
    starts, ends, words = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, FOLDED_BYTE_VALUES)
    end = np.repeat(words[1:], np.diff(words))
    at = np.arange(len(hashes))
    begins = np.zeros(len(hashes), bool)
    begins[words[:-1][np.diff(words) > 0]] = True
    at = at[(at + width <= end) | begins]
    end, combined = end[at], np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, padded[at + k], np.uint64(0))
    combined = mix(combined)
    bounds = np.searchsorted(at, words)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        combined[first:last].sort()
    new = np.ones(len(combined), bool)
    new[1:] = combined[1:] != combined[:-1]
    new[bounds[:-1][bounds[:-1] < len(combined)]] = True
    return combined[new], np.diff(np.concatenate([[0], np.cumsum(new)])[bounds])


def set_ids(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; of no meaning for empty sets."""
    full = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        out[full] = mix(np.add.reduceat(mix(elements), starts) ^ np.bitwise_xor.reduceat(elements, starts))
    return out


def parity_sketches(elements: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set, bits that its elements flip: two to four for an element, a power of two in all, 64 at least."""
    bits = 1 << np.ceil(np.log2(np.maximum(sizes * 2, 64))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(bits)])
    at = base[:-1].repeat(sizes) + (elements & (bits.repeat(sizes) - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(at, minlength=int(base[-1])).astype(np.uint8) & 1, bitorder="little").tobytes()
    base //= 8
    return [packed[i:j] for i, j in zip(base[:-1].tolist(), base[1:].tolist())]


def sketch_distance(a: bytes, b: bytes) -> int:
    """Bits in which two parity sketches differ, the longer one folded: never more than the sets' symmetric difference."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    if len(a) < len(b):
        a, b, x, y = b, a, y, x
    for half in (len(a) * 4 >> k for k in range((len(a) // len(b)).bit_length() - 1)):
        x = (x >> half) ^ (x & ((1 << half) - 1))
    return (x ^ y).bit_count()


def similar(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    """Whether two sorted sets reach the Jaccard similarity, in percent; two empty sets don't."""
    both = len(a) + len(b)
    shared = both - len(np.union1d(a, b))
    return both > 0 and 100 * shared >= threshold * (both - shared)


def sketch_keys(elements: np.ndarray, sizes: np.ndarray, parts: np.ndarray, keep: np.ndarray,
                levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` first sketch parts of each set, rare shingles first, as keys with the set's position.

    ``parts`` is the number of parts of a set's sketch, 0 for one to each element; ``levels`` ranks
    how common the shingles of each counter are.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    count = parts[owner].astype(np.uint64)
    part = ((elements >> np.uint64(32)) * count) >> np.uint64(32)
    first = np.ones(len(elements), bool)
    first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]) | (count[1:] == 0)
    first = np.flatnonzero(first)
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    owner = owner[first]
    keys = mix(np.bitwise_xor.reduceat(elements, first) + parts[owner].astype(np.uint64))
    level = np.minimum.reduceat(levels[elements >> np.uint64(64 - COUNTER_BITS)], first).astype(np.uint64)
    order = np.lexsort(((level << np.uint64(58)) | (keys >> np.uint64(6)), owner))
    owner = owner[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(sizes)))[owner]
    kept = rank < keep[owner]
    return keys[order][kept], owner[kept]


def band_keys(elements: np.ndarray, sizes: np.ndarray, threshold: int, levels: np.ndarray):
    """Lookup keys of each set in its own size band, and in the band below if that holds sizes similar enough.

    ``threshold`` is the least similarity in percent.
    """
    sizes = sizes.astype(np.int64)
    band = np.maximum(0, np.ceil(np.log2(np.maximum(sizes, 1) / WHOLE_SET))).astype(np.int64)
    top = WHOLE_SET << band
    parts = np.where(band > 0, top, 0)
    differ = lambda a, b: (a + b) * (100 - threshold) // (100 + threshold)
    # With a part to each element, only the set's own elements that the other lacks change its parts.
    alone = sizes * (100 - threshold) // 100
    own = np.where(band > 0, differ(sizes, sizes * 100 // threshold), alone)
    yield sketch_keys(elements, sizes, parts, own + 1, levels)
    below = (band > 0) & (-(-sizes * threshold // 100) <= top // 2)
    some = np.where(below, sizes, 0)
    keys, owner = sketch_keys(elements[np.repeat(below, sizes)], some, np.where(band > 1, top // 2, 0),
                              np.where(band > 1, differ(sizes, top // 2), alone) + 1, levels)
    yield keys, owner


def _signatures(width: int, id_column: str, text_column: str):
    """A row for each document, then the partition's shingle counts in slices."""
    names = ["doc_id", "n_shingles", "set_id", "sketch", "slice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in slices(batches, text_column, SLICE):
            elements, sizes = shingle_sets(text_array(batch.column(text_column)), width)
            counts += np.bincount(elements >> np.uint64(64 - COUNTER_BITS), minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                 pa.array(set_ids(elements, sizes).view(np.int64), mask=sizes == 0),
                 pa.array(parity_sketches(elements, sizes), pa.binary()), pa.nulls(len(sizes), pa.int32())], names)
        none = pa.nulls(COUNTER_SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array([x.tobytes() for x in np.split(counts, COUNTER_SLICES)], pa.binary()),
             pa.array(range(COUNTER_SLICES), pa.int32())], names)
    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                     ["slice", "counts"])


def _levels(marks: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, in powers of two over the mean; a table of fixed size."""
    rows = (marks.where("slice is not null").select("slice", "sketch").repartition(COUNTER_SLICES, "slice")
            .mapInArrow(_summed, "slice int, counts binary").collect())
    if not rows:
        return np.zeros(1 << COUNTER_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)])
    return np.clip(np.log2(np.maximum(counts, 1) / max(counts.mean(), 1)) * 2, 0, 63).astype(np.uint8)


def _lookups(width: int, threshold: int, text_column: str, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, SLICE):
            elements, sizes = shingle_sets(text_array(batch.column(text_column)), width)
            ids = set_ids(elements, sizes).view(np.int64)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True  # equal sets of a slice are looked up once
            elements, sizes = elements[np.repeat(new, sizes)], np.where(new, sizes, 0)
            for keys, owner in band_keys(elements, sizes, threshold, levels.value):
                keys &= np.uint64((1 << KEY_BITS) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[owner])], ["key", "set_id"])
    return run


def _looked_up(texts: DataFrame, width: int, threshold: int, levels) -> DataFrame:
    """The lookups of all texts, as they are shuffled.

    Keys are moved to the highest bits: their zero bytes then lie next to those that begin a row, and compress with them.
    """
    rows = texts.mapInArrow(_lookups(width, threshold, "text", levels), "key long, set_id long")
    return rows.select(F.shiftleft("key", 64 - KEY_BITS).alias("key"), "set_id")


def _elements(width: int, wanted):
    """The sets of the texts whose slot is marked in the bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for part in slices(iter([batch]), "text", SLICE):
                elements, sizes = shingle_sets(text_array(part.column("text")), width)
                ends = np.cumsum(sizes).tolist()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([elements[i:j].tobytes() for i, j in zip([0, *ends], ends)], pa.binary())], ["id", "elements"])
    return run


def _near_sketches(threshold: int):
    """Keep the pairs whose sizes and sketches allow the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(k).to_numpy() for k in ("n_a", "n_b")]
            most = (sizes[0] + sizes[1]) * (100 - threshold) // (100 + threshold)
            keep = [sketch_distance(x, y) <= d for x, y, d in
                    zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), most.tolist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _similar_sets(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), threshold)
                    for x, y in zip(batch.column("elements_a"), batch.column("elements_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the columns of ``values`` to both ends of each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in values.columns if c != "id"]), end)
    return pairs


def _across(threshold: int):
    """Pairs of different components among two blocks of a key's sets, if their sketches allow the similarity.

    Pairs that also share a key listed in both ``earlier`` columns are left to that key.
    """
    def run(key, table):
        table = table.sort_by([("n", "ascending"), ("id", "ascending")])
        earlier = [frozenset(x) for x in table.column("earlier").to_pylist()]
        if frozenset.intersection(*earlier):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        ids, groups, blocks, sizes = (table.column(c).to_numpy() for c in ("id", "component_id", "block", "n"))
        sketches, same, pairs = table.column("sketch").to_pylist(), key[1].as_py() == key[2].as_py(), []
        lengths = np.array([len(x) for x in sketches])
        for length in np.unique(lengths).tolist():
            # Similar sets have similar sizes: those whose sketch is this long, and the next larger ones folded to it.
            first, own = np.searchsorted(lengths, [length, length + 1])
            last = np.searchsorted(sizes, sizes[own - 1] * 100 // threshold, "right")
            folded = np.array([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, length // 8), axis=0) for x in sketches[first:last]])
            for i in range(first, own):
                end = np.searchsorted(sizes, sizes[i] * 100 // threshold, "right")
                other = np.flatnonzero((groups[i + 1:end] != groups[i]) & (same | (blocks[i + 1:end] != blocks[i]))) + i + 1
                most = (sizes[i] + sizes[other]) * (100 - threshold) // (100 + threshold)
                near = other[np.bitwise_count(folded[other - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64) <= most]
                pairs += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in near if earlier[i].isdisjoint(earlier[j])]
        a, b = zip(*pairs) if pairs else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    threshold: int = 75, neighbours: int = 8, block_rows: int = 10000) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Words are what stands between ASCII white space, with A-Z in lower case.
    A text with fewer than ``width`` words is one shingle; a null text or one
    without words has an empty set and is similar to nothing. Two documents
    link when their sets' Jaccard similarity is at least ``threshold``
    percent. Ids must be unique longs; other columns are ignored.

    Returns one row for each document: ``doc_id``, ``n_shingles`` (the size
    of its set) and ``component_id``, the smallest id that links reach from
    it. An empty table gives an empty result.

    Equal sets are looked up once. The sets found under one key are compared
    with their ``neighbours`` last ones in a common random order and with the
    first, which is every pair of a small group and joins most members of a
    large one. In larger groups that are still in several components, the
    sketches of all members are then compared in blocks of about
    ``block_rows``, and only pairs that may link two components are written.
    A passage puts the same documents under many keys, so each set lists its
    ``neighbours`` largest groups, and a pair counts in the first that both list.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marks = stored(texts.mapInArrow(_signatures(width, "id", "text"),
                                    "doc_id long, n_shingles long, set_id long, sketch binary, slice int"), "sets")
    levels = spark.sparkContext.broadcast(_levels(marks))
    marks = marks.where("slice is null").withColumn("set_id", F.coalesce("set_id", F.xxhash64("doc_id")))
    firsts = marks.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"))

    same_key = Window.partitionBy("key")
    shared = (_looked_up(texts, width, threshold, levels)
              .select("*", F.min("set_id").over(same_key).alias("low"), F.max("set_id").over(same_key).alias("high"))
              .where("low <> high").select("key", "set_id").distinct())
    shared = stored(shared.join(firsts, "set_id").select("key", "id", "n"), "lookups")
    levels.unpersist()

    ordered = same_key.orderBy(F.xxhash64("id"), "id")
    one = F.struct("id", "n")
    near = F.concat(F.collect_list(one).over(ordered.rowsBetween(-neighbours, -1)), F.array(F.first(one).over(ordered)))
    near = F.filter(near, lambda x: (x.id != F.col("id")) & (100 * F.least("n", x.n) >= threshold * F.greatest("n", x.n)))["id"]
    pairs = (shared.select("id", "n", near.alias("others")).select("id", F.explode("others").alias("other"))
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    sketches = marks.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")
    pairs = stored(_with_both(pairs, sketches).mapInArrow(_near_sketches(threshold), "a long, b long"), "pairs")
    links = stored(_verified(texts, pairs, width, threshold), "links")
    groups = components(links)

    members = shared.join(groups, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("component_id"))
    large = (members.groupBy("key").agg(F.count("*").alias("size"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
             .where((F.col("size") > neighbours + 1) & (F.col("low") != F.col("high"))))
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    members = stored(members.join(large.select("key", "size", blocks.alias("blocks")), "key"), "members")
    largest = members.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct(-F.col("size"), "key"))), 1, neighbours)["key"].alias("largest"))
    place = F.array_position("largest", F.col("key")).cast("int")
    earlier = F.slice("largest", F.lit(1), F.when(place > 0, place - 1).otherwise(F.size("largest")))
    members = (members.join(sketches.join(largest, "id"), "id").withColumn("earlier", earlier)
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("key", "id", "component_id", "n", "sketch", "earlier", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))
    rest = members.groupBy("key", "x", "y").applyInArrow(_across(threshold), "a long, b long").distinct()
    bridges = _verified(texts, stored(rest, "pairs"), width, threshold)

    groups = components(groups.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(bridges))
    firsts = firsts.join(groups, "id", "left").select("set_id", F.coalesce("component_id", "id").alias("component_id"))
    return (marks.join(firsts, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _sets_of(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the given ids, stored.

    A bitmap of fixed size spares most other texts the way through the join; it never drops a wanted one.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << SLOT_BITS))
    rows = (ids.select((slot + 1).alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
    wanted = np.zeros((1 << SLOT_BITS) // 8, np.uint8)
    for bucket, bits in rows:
        wanted[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    wanted = texts.sparkSession.sparkContext.broadcast(wanted)
    sets = texts.withColumn("slot", slot).mapInArrow(_elements(width, wanted), "id long, elements binary")
    sets = stored(sets.join(ids, "id", "left_semi"), "elements")
    wanted.unpersist()
    return sets


def _verified(texts: DataFrame, pairs: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    return _with_both(pairs, _sets_of(texts, ids, width)).mapInArrow(_similar_sets(threshold), "a long, b long")
