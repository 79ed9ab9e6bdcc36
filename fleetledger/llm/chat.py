"""Chat formatting by columnar byte assembly.

The turns of a slice of conversations are laid out at once: numpy adds up the
lengths of all headers, contents and end marks, and scatters their bytes into
one buffer that Arrow takes as a text column. Control strings inside a text
are escaped with a backslash after their first character, and one more for
each that stands there already, so that the format can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.bpe import spans
from fleetledger.llm.textarrays import slices, text_array, utf8

BEGIN, HEADER_END, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: What follows the first character of a control string, of this template and of others in use.
TAILS = r"(\||/?s>|/?INST\])"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
PIECES = "conv_id long, piece long, text string, n_turns long, loss_starts array<long>, loss_ends array<long>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([<\[])(\\*)" + TAILS, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + TAILS, r"\1\2\3", text)


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted texts of the conversations that begin at the turns ``first``, and the code points at which each content begins and ends."""
    names, name_at = utf8(roles)
    contents, content_at = utf8(texts)
    name_size, content_size = np.diff(name_at), np.diff(content_at)
    size = len(BEGIN) + name_size + len(HEADER_END) + content_size + len(END)
    end = np.cumsum(size)
    start = end - size
    content_start = start + len(BEGIN) + name_size + len(HEADER_END)
    buffer = np.empty(int(end[-1]) if len(end) else 0, np.uint8)
    for mark, at in ((BEGIN, start), (HEADER_END, content_start - len(HEADER_END)), (END, end - len(END))):
        buffer[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    buffer[spans(start + len(BEGIN), name_size)] = names
    buffer[spans(content_start, content_size)] = contents
    points = np.append(0, np.cumsum((buffer & 0xC0) != 0x80))
    conversation = np.repeat(first, np.diff(np.append(first, len(size))))
    origin = points[start[conversation]] if len(size) else conversation
    offsets = np.append(start[first], len(buffer)).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])
    return formatted, points[content_start] - origin, points[content_start + content_size] - origin


def _formatted(learn_from: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, piece = object(), 0
        for batch in slices(batches, "text"):
            ids = batch.column("conv_id").to_pylist()
            first = np.array([i for i, c in enumerate(ids) if i == 0 or c != ids[i - 1]], np.int64)
            roles = text_array(batch.column("role"))
            taught = pc.equal(roles, learn_from).to_numpy(zero_copy_only=False)
            escaped_roles = escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))
            text, starts, ends = assemble(escaped_roles, escape(text_array(batch.column("text"))), first)
            pieces = []
            for i in first.tolist():
                piece = piece + 1 if ids[i] == last else 0
                last = ids[i]
                pieces.append(piece)
            last = ids[-1]
            counts = np.append(0, np.cumsum(taught))[np.append(first, len(ids))].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(counts), pa.array(x[taught])) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in first], pa.int64()), pa.array(pieces, pa.int64()), text.cast(pa.string()),
                                              pa.array(np.diff(np.append(first, len(ids)))), *lists],
                                             ["conv_id", "piece", "text", "n_turns", "loss_starts", "loss_ends"])
    return run


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format conversations for training, with the spans of text to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns stand in the order of
    ``turn``, then of role and text, nulls first; null roles and texts are empty. Returns a row for each conversation:
    ``conv_id``, ``piece``, ``text``, ``n_turns``, ``loss_starts`` and ``loss_ends``, the code points of ``text`` between
    which the contents of ``learn_from`` turns stand. A conversation too long for one slice of about 4 MB comes in
    several rows, numbered by ``piece``, that follow each other in their partition, so memory stays bounded.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_formatted(learn_from), PIECES)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role) if "\\" in role else role, unescape(content)) for role, content in TURN.findall(text)]
