"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of
labelled text. A text is cut, from left to right, into the longest phrases
that the sample contains; the fewer phrases a text needs for its length, the
closer it is to the language (its cross-parsing entropy is lower). All texts
of a slice walk through an automaton side by side in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetledger.llm.textarrays import slices, text_array

UNKNOWN = "und"
#: Symbols: 0 ends a piece, 1 stands between words, 2 for any letter that the samples lack.
END, GAP, RARE = 0, 1, 2
#: So many symbols, of the most common letters, have a column in the table of moves; the moves of others are looked up.
COLUMNS = 123
PIECE = 512


@lru_cache(1)
def letters() -> np.ndarray:
    """Each letter's lower-case code point; 0 for other characters."""
    lower = [chr(c).lower() if chr(c).isalpha() else "" for c in range(0x110000)]
    return np.fromiter((ord(x[0]) if x else 0 for x in lower), np.uint32, 0x110000)


def normalised(text: str) -> np.ndarray:
    """Lower-case letters with one 0 for what stands between them."""
    points = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = points > 0
    keep[1:] |= points[:-1] > 0
    return points[keep]


class Automaton(NamedTuple):
    """Moves between the states of a text's substrings.

    ``table`` has a row for each state and a column for each common symbol, ``moves`` the state that follows each of ``keys``,
    a state and a rarer symbol in one number. Where a phrase can't go on, a move is the bitwise inverse of the state in which
    the next phrase begins.
    """

    table: np.ndarray
    keys: np.ndarray
    moves: np.ndarray

    def _look_up(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each rarer symbol, and whether there is one."""
        if not len(self.keys):
            return np.zeros(len(state), np.int32), np.zeros(len(state), bool)
        key = (state.astype(np.int64) << 21) | symbol
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return self.moves[at], self.keys[at] == key

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        common = symbol < self.table.shape[1]
        if common.all():
            return self.table.ravel()[state * self.table.shape[1] + symbol]
        move = self.table[state, np.where(common, symbol, RARE)]
        rare = np.flatnonzero(~common)
        # A new phrase begins where this one can't go on; a symbol that no phrase knows ends it, as any unknown letter does.
        start = len(self.table) - 1
        fresh, begins = self._look_up(np.full(len(rare), start), symbol[rare])
        move[rare[begins]] = ~fresh[begins]
        further, goes_on = self._look_up(state[rare], symbol[rare])
        goes_on &= state[rare] != start
        move[rare[goes_on]] = further[goes_on]
        return move


def suffix_automaton(symbols: list[int], width: int) -> Automaton:
    """The automaton of a text's substrings, with a column for each symbol below ``width``."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
    # The last state is that before a phrase: a text begins there, and goes there after a symbol that the sample lacks.
    restart = np.full(width, ~len(moves), np.int32)
    for c, state in moves[0].items():
        if c < width:
            restart[c] = ~state
    table, others = np.tile(restart, (len(moves) + 1, 1)), {len(moves) << 21 | c: state for c, state in moves[0].items() if c >= width}
    for state, row in enumerate(moves):
        common = [c for c in row if c < width]
        table[state, common] = [row[c] for c in common]
        if len(common) < len(row):
            others.update({state << 21 | c: target for c, target in row.items() if c >= width})
    table[:, END] = np.arange(len(table))
    keys = np.array(sorted(others), np.int64)
    return Automaton(table, keys, np.array([others[k] for k in keys.tolist()], np.int32))


class LanguageModel:
    """An automaton for each language, in alphabetical order."""

    def __init__(self, samples: dict[str, list[str]], letters_each: int):
        texts = {}
        for language in sorted(samples):
            parts, size = [], 0
            for text in samples[language]:
                parts.append(normalised(text)[:letters_each - size])
                size += len(parts[-1]) + 1
                if size >= letters_each:
                    break
            texts[language] = np.concatenate([np.append(x, 0) for x in parts])
        common = Counter(np.concatenate([*texts.values(), np.zeros(1, np.uint32)]).tolist())
        common.pop(0)
        self.symbols = np.where(letters() > 0, RARE, GAP).astype(np.uint32)
        known = np.zeros(0x110000, np.uint32)
        by_count = [point for point, _ in common.most_common()]
        for k, point in enumerate(sorted(by_count[:COLUMNS - 3]) + by_count[COLUMNS - 3:]):
            known[point] = k + 3
        self.symbols = np.where(known[letters()] > 0, known[letters()], self.symbols)
        known[0] = GAP
        self.languages = list(texts)
        self.tables = [suffix_automaton(known[x].tolist(), min(int(known.max()) + 1, COLUMNS)) for x in texts.values()]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of phrases of each text by language, and the number of its letters.

        Long texts are parsed in pieces of ``PIECE`` symbols.
        """
        joined = self.symbols[np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)]
        ends = np.cumsum([len(t) + 1 for t in texts])
        keep = joined > GAP
        keep[1:] |= joined[:-1] > GAP
        kept = np.append(0, np.cumsum(keep))
        joined, bounds = joined[keep], np.append(0, kept[ends])
        sizes = np.diff(bounds)
        count = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), count)
        order = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        starts = bounds[owner] + order * PIECE
        lengths = np.minimum(bounds[owner + 1] - starts, PIECE)
        by_length = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[by_length], lengths[by_length], owner[by_length]
        width = int(lengths[0]) if len(lengths) else 0
        alive = np.searchsorted(-lengths, -np.arange(width), "left")
        found = np.zeros((len(texts), len(self.tables)))
        for k, automaton in enumerate(self.tables):
            state, breaks = np.full(len(starts), len(automaton.table) - 1), np.zeros(len(starts), np.int64)
            for step in range(width):
                n = alive[step]
                move = automaton.follow(state[:n], joined[starts[:n] + step])
                broken = move < 0
                breaks[:n] += broken
                state[:n] = np.where(broken, ~move, move)
            found[:, k] = np.bincount(owner, breaks, len(texts))
        inner = np.append(0, np.cumsum(joined > GAP))
        return found, inner[bounds[1:]] - inner[bounds[:-1]]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by which share it needs fewer phrases than the next."""
        found, size = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = found.argmin(axis=1)
        ranked = np.sort(found, axis=1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, min(1, ranked.shape[1] - 1)], 1) if len(self.languages) > 1 else np.ones(len(texts))
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, size)], np.where(size > 0, score, 0.0)


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
        letters_each: int = 30_000) -> LanguageModel:
    """Build the model from at most ``letters_each`` characters of labelled text for each language.

    The sample is that of the lowest hashes of the ids, so it is the same in every run. Rows without a text or
    label are left out.
    """
    rows = labelled.select(F.xxhash64(id_column).alias("at"), F.col(language_column).alias("lang"),
                           F.substring(text_column, 1, letters_each).alias("text")).where("lang is not null and length(text) > 0")
    # Only the share of the hashes that holds about eight times the sample is read and sorted, for all languages at once.
    highest = {lang: min(2 ** 63 - 1, int((min(1.0, 8 * letters_each / size) * 2 - 1) * 2.0 ** 63))
               for lang, size in rows.groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    if not highest:
        return LanguageModel({}, letters_each)
    limits = F.create_map(*(F.lit(x) for pair in highest.items() for x in pair))
    first = Window.partitionBy("lang").orderBy("at", "text")
    found = rows.where(F.col("at") <= limits[F.col("lang")]).withColumn("place", F.row_number().over(first)).where("place <= 200")
    samples: dict[str, list[str]] = {lang: [] for lang in highest}
    for r in found.orderBy("lang", "place").collect():
        samples[r.lang].append(r.text)
    return LanguageModel(samples, letters_each)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", language_column: str = "lang_pred",
             score_column: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and a score from 0 to 1; columns of these names are replaced.

    The language that needs the fewest phrases wins, of equal ones the first by name. The score is the share of
    phrases that it saves over the second. A null text, or one without a letter, has language ``und`` and score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = [n for n in docs.columns if n not in (language_column, score_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 1 << 20):
            languages, scores = held.value.predict(text_array(batch.column(text_column)).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(languages, pa.string()), pa.array(scores)],
                                             [*names, language_column, score_column])

    schema = T.StructType([*(docs.schema[n] for n in names), T.StructField(language_column, T.StringType()), T.StructField(score_column, T.DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(id_column: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept out of the fit: one of ``folds``, by the checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0
