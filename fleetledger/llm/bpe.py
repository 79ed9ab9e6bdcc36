"""Byte-level BPE with a word lexicon in a minimal automaton.

The words that are frequent in a corpus are compiled, with their token ids,
into an acyclic automaton whose equal endings are shared. The automaton is a
flat file that every Python worker maps into memory. A text is split into
words in numpy, each distinct word of a slice is looked up once, and the
words that the lexicon lacks are merged by the vocabulary's rules, many at a
time. Ids are those of the vocabulary's own library for every text.
"""

from __future__ import annotations

import atexit
import json
import math
import re
import shutil
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.llm.tables import stored
from fleetledger.llm.textarrays import slices, span_hashes, text_array, utf8

SPACE, LETTER, NUMBER, OTHER = range(4)
#: White space outside the ASCII range 9 to 13 and 32.
WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
#: Bytes of text that a worker encodes at a time; it needs about a hundred times as many.
SLICE = 1 << 20
NO_RANK = np.uint32(0xFFFFFFFF)


@lru_cache(1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(9, 14), 32, *WIDE_SPACES]] = SPACE
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8, and where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    for lead, mask, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
        some = np.flatnonzero((points >= lead) & (points < (lead + 0x20 if more == 1 else lead + 0x10)) & (data[at] >= 0xC0))
        value = points[some] & mask
        for k in range(1, more + 1):
            value = (value << 6) | (data[at[some] + k] & 0x3F)
        points[some] = value + np.uint32(0x200000)  # marked, so that a later pass leaves it
    return at, np.where(points >= 0x200000, points - np.uint32(0x200000), points)


class Vocabulary:
    """The merge rules, token texts and special tokens of a byte-level vocabulary file."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        ids = parsed["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.special = {t["content"].encode(): t["id"] for t in parsed["added_tokens"]}
        texts = {i: bytes(map(byte_of.__getitem__, t)) for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        texts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.token_ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.byte_ids = np.zeros(256, np.uint32)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = ids[char]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in parsed["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.uint64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.uint32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.uint32)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words begin into which the texts are split, and the id of those that are special tokens or -1."""
        specials, cuts = [], [offsets[offsets < len(data)]]
        if self.special:
            pattern = b"|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
            whole = data.tobytes()
            edges = iter(offsets[1:].tolist())
            edge = next(edges, 0)
            for m in re.finditer(pattern, whole):
                while edge <= m.start():
                    edge = next(edges)
                if m.end() <= edge:
                    specials.append((m.start(), self.special[m[0]]))
                    cuts.append(np.array([m.start(), m.end()] if m.end() < len(data) else [m.start()]))
        at, points = code_points(data)
        kind, blank = character_classes()[points], points == 32
        edge = np.zeros(len(at) + 1, bool)
        edge[np.searchsorted(at, np.concatenate(cuts))] = True
        edge[-1] = True
        before = np.concatenate([[OTHER], kind[:-1]])
        after = np.concatenate([kind[1:], [SPACE]])
        new = edge[:-1] | (kind != before)
        joined = np.concatenate([[False], blank[:-1]]) & ~edge[:-1]
        starts = np.where(kind == SPACE, new | ((after != SPACE) & ~edge[1:]), new & ~joined)
        for i in np.flatnonzero((points == 39) & new & ~joined).tolist():
            m = CONTRACTION.match(data[at[i]:at[i] + 3].tobytes())
            if m and not edge[i + 1:i + len(m[0])].any():
                starts[i + 1] = False
                if i + len(m[0]) < len(starts):
                    starts[i + len(m[0])] = True
        begins = at[starts]
        kinds = np.full(len(begins), -1, np.int64)
        if specials:
            where = np.searchsorted(begins, [s for s, _ in specials])
            kinds[where] = [i for _, i in specials]
            inside = np.zeros(len(begins), bool)
            for s, i in specials:
                end = s + int(self.token_ends[i + 1] - self.token_ends[i])
                inside[np.searchsorted(begins, s) + 1:np.searchsorted(begins, end)] = True
            begins, kinds = begins[~inside], kinds[~inside]
        return begins, kinds

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row and their number for each word, by the merge rules."""
        sizes = ends - starts
        word = np.repeat(np.arange(len(starts)), sizes)
        ids = self.byte_ids[data[spans(starts, sizes)]]
        done_words, done_ids = [], []
        while len(ids):
            same = word[1:] == word[:-1]
            keys = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.append(np.where(same & (self.pairs[at] == keys), self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, ~same))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids))))
            idle = best == NO_RANK
            done_words.append(word[idle])
            done_ids.append(ids[idle])
            hit = ~idle & (rank == best)
            # In a row of equal pairs, such as a a a, every second one merges.
            run = np.arange(len(hit)) - np.maximum.accumulate(np.where(hit, -1, np.arange(len(hit))))
            hit &= run % 2 == 1
            ids[hit] = self.merged[rank[hit]]
            keep = ~idle
            keep[1:] &= ~hit[:-1]
            ids, word = ids[keep], word[keep]
        word, ids = np.concatenate(done_words or [word]), np.concatenate(done_ids or [ids])
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))

    def text(self, ids: np.ndarray) -> bytes:
        ids = ids.astype(np.int64)
        sizes = self.token_ends[ids + 1] - self.token_ends[ids]
        return self.token_bytes[spans(self.token_ends[ids], sizes)].tobytes()


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices of all spans in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def compile_lexicon(words: list[bytes], ids: list[np.ndarray]) -> dict[str, np.ndarray]:
    """A minimal acyclic automaton of the words, which gives each word its place in sorted order.

    Nodes with the same endings are one. An edge carries the number of words that sort before those behind it,
    so the sum along a word's path is its place, and ``ends`` and ``ids`` hold its tokens there.
    """
    nodes: dict[tuple, int] = {}
    count: list[int] = []
    edges: list[tuple[int, int, int, int]] = []

    def close(final: bool, children: list[tuple[int, int]]) -> int:
        key = (final, *children)
        if key not in nodes:
            nodes[key] = len(count)
            before = int(final)
            for byte, child in children:
                edges.append((len(count), byte, child, before))
                before += count[child]
            count.append(before)
            finals.append(final)
        return nodes[key]

    order, finals = sorted(range(len(words)), key=words.__getitem__), []
    open_nodes: list[list] = [[False, []]]
    last = b""
    for word in [*(words[i] for i in order), None]:
        shared = 0
        while word is not None and shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:
            final, children = open_nodes.pop()
            open_nodes[-1][1].append((last[len(open_nodes) - 1], close(final, children)))
        if word is not None:
            open_nodes += [[False, []] for _ in word[shared:]]
            open_nodes[-1][0] = True
            last = word
    root = close(*open_nodes[0])
    edges.sort()
    table = np.array(edges, np.int64).reshape(-1, 4)
    return {"edges": table[:, 0] * 256 + table[:, 1], "next": table[:, 2], "before": table[:, 3], "final": np.array(finals, np.int64),
            "root": np.array([root]), "ends": np.cumsum([0, *(len(ids[i]) for i in order)]),
            "ids": np.concatenate([np.empty(0, np.int64), *(ids[i] for i in order)]).astype(np.int64)}


def look_up(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of each word in the lexicon, or -1."""
    place, state = np.zeros(len(starts), np.int64), np.full(len(starts), lexicon["root"][0])
    alive = np.flatnonzero(ends > starts) if len(lexicon["edges"]) else np.empty(0, np.int64)
    place[ends <= starts if len(lexicon["edges"]) else slice(None)] = -1
    step = 0
    while len(alive):
        key = state[alive] * 256 + data[starts[alive] + step]
        at = np.minimum(np.searchsorted(lexicon["edges"], key), len(lexicon["edges"]) - 1)
        known = lexicon["edges"][at] == key
        place[alive[~known]] = -1
        alive, at = alive[known], at[known]
        state[alive] = lexicon["next"][at]
        place[alive] += lexicon["before"][at]
        step += 1
        over = starts[alive] + step == ends[alive]
        ended = alive[over]
        place[ended[lexicon["final"][state[ended]] == 0]] = -1
        alive = alive[~over]
    return place


def save_lexicon(lexicon: dict[str, np.ndarray], path: str) -> None:
    """One flat file of 64-bit numbers: the sizes of the arrays, then the arrays."""
    np.concatenate([[len(x) for x in lexicon.values()], *lexicon.values()]).astype(np.int64).tofile(path)


def map_lexicon(path: str) -> dict[str, np.ndarray]:
    names = ["edges", "next", "before", "final", "root", "ends", "ids"]
    numbers = np.memmap(path, np.int64, "r")
    cuts = np.cumsum([len(names), *numbers[:len(names)]])
    return {name: numbers[i:j] for name, i, j in zip(names, cuts[:-1], cuts[1:])}


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: dict[str, np.ndarray]) -> pa.ListArray:
    data, offsets = utf8(texts)
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    starts, special = vocabulary.words(data, offsets)
    ends = np.append(starts[1:], len(data))
    _, some, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    place = look_up(lexicon, data, starts[some], ends[some])
    place[special[some] >= 0] = -1
    known, new = place >= 0, np.flatnonzero((place < 0) & (special[some] < 0))
    merged, counts = vocabulary.merge(data, starts[some[new]], ends[some[new]])
    pool = np.concatenate([lexicon["ids"], merged, special[some]])
    first, size = np.zeros(len(some), np.int64), np.ones(len(some), np.int64)
    first[known], size[known] = lexicon["ends"][place[known]], np.diff(lexicon["ends"])[place[known]]
    first[new], size[new] = len(lexicon["ids"]) + np.cumsum(counts) - counts, counts
    marked = special[some] >= 0
    first[marked] = len(lexicon["ids"]) + len(merged) + np.flatnonzero(marked)
    ids = pool[spans(first[which], size[which])].astype(np.int32)
    total = np.append(0, np.cumsum(size[which]))
    return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, offsets)], pa.int32()), pa.array(ids))


def decode_texts(ids: pa.Array, vocabulary: Vocabulary) -> list[str]:
    """The text of each list of token ids."""
    return [vocabulary.text(x.values.to_numpy()).decode("utf-8", "replace") if x.is_valid else "" for x in ids]


def _frequent(vocabulary, least: int):
    """Words and their counts in each slice of text, without those that are rare there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, offsets = utf8(text_array(batch.column("text")))
            if len(data):
                starts, special = vocabulary.value.words(data, offsets)
                ends = np.append(starts[1:], len(data))
                starts, ends = starts[special < 0], ends[special < 0]
                _, some, counts = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                some, counts = some[counts >= least], counts[counts >= least]
                yield pa.RecordBatch.from_arrays([pa.array([data[i:j].tobytes() for i, j in zip(starts[some].tolist(), ends[some].tolist())], pa.binary()),
                                                  pa.array(counts)], ["word", "n"])
    return run


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The vocabulary in the file at ``path``, a plain path of the driver's own disk or one that Spark reads."""
    if "://" in path:
        return Vocabulary(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def fit_lexicon(docs: DataFrame, vocabulary, text_column: str = "text", words: int = 50_000, least: int = 3) -> str:
    """Compile the most frequent words of a corpus and ship the file to all executors; returns its name there.

    All texts are counted, and at most ``words`` words reach the driver; a word counts in each slice of about 1 MB in which it occurs ``least`` times. Which
    words the lexicon holds changes the speed of encoding, never its result.
    """
    spark = docs.sparkSession
    counted = stored(docs.select(F.col(text_column).alias("text")).mapInArrow(_frequent(vocabulary, least), "word binary, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "words")
    # Counts in steps of an eighth: the lowest step that still leaves at most ``words`` words is found before any word is fetched.
    step, left, lowest = F.floor(F.log("n") / math.log(1.125)), words, math.inf
    for r in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= r["count"]
        if left < 0:
            break
        lowest = r.step
    top = sorted(counted.where(step >= lowest).collect(), key=lambda r: (-r.n, bytes(r.word))) if lowest < math.inf else []
    found = [bytes(r.word) for r in top]
    data, ends = np.frombuffer(b"".join(found), np.uint8), np.cumsum([0, *map(len, found)])
    ids, counts = vocabulary.value.merge(data, ends[:-1], ends[1:])
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, True)
    name = f"lexicon-{uuid.uuid4().hex}"
    save_lexicon(compile_lexicon(found, np.split(ids.astype(np.int64), np.cumsum(counts)[:-1]) if found else []), f"{folder}/{name}")
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _encoder(vocabulary, lexicon: str, text_column: str, names: list[str], ids_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = map_lexicon(SparkFiles.get(lexicon))
        for batch in slices(batches, text_column, SLICE):
            ids = encode_texts(text_array(batch.column(text_column)), vocabulary.value, mapped)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), ids], [*names, ids_column])
    return run


def encode(docs: DataFrame, vocabulary_path: str, text_column: str = "text", ids_column: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of each whole text as ``ids_column``; a column of that name is replaced.

    ``keep`` names the other columns to return, by default all. Special tokens in a text become their ids, as the
    vocabulary's library has it. A null or empty text has no ids; an empty table stays empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs.sparkSession, vocabulary_path))
    lexicon = fit_lexicon(docs, vocabulary, text_column)
    names = [n for n in (docs.columns if keep is None else keep) if n != ids_column]
    schema = T.StructType([*(docs.schema[n] for n in names), T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    return docs.select(*dict.fromkeys([*names, text_column])).mapInArrow(_encoder(vocabulary, lexicon, text_column, names, ids_column), schema)


def decode(encoded: DataFrame, vocabulary_path: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of the token ids; bytes that aren't UTF-8 become U+FFFD and null ids an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(encoded.sparkSession, vocabulary_path))
    names = [n for n in encoded.columns if n != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(decode_texts(batch.column(ids_column), vocabulary.value), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts], [*names, text_column])

    return encoded.mapInArrow(run, T.StructType([*(encoded.schema[n] for n in names), T.StructField(text_column, T.StringType())]))
