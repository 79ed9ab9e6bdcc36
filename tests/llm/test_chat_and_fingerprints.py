"""Formatted chats read back exactly; fingerprints follow small edits. All turns are made up for the tests."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import chat, piecewise

ODD = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|>", "<\\\\|<|<|", "", None, "é\U0001f600 <s>", "[\\INST] \\", "[<|[INST]"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(st.sampled_from("ab\\\n<|")), st.text(st.sampled_from("<[|\\/s>INT]im_endé\n"))), min_size=1, max_size=5))
def test_any_turns_read_back(turns):
    ids = pa.array([1] * len(turns), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, pa.array([r for r, _ in turns]), pa.array([t for _, t in turns])], ["conv_id", "role", "text"])
    out = list(chat._formatted("a")(iter([batch])))[0].to_pylist()[0]
    assert chat.read_turns(out["text"]) == turns
    assert [chat.unescape(out["text"][i:j]) for i, j in zip(out["loss_starts"], out["loss_ends"])] == [t for r, t in turns if r == "a"]


def test_conversations(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", ODD[(c + t) % len(ODD)]) for c in range(12) for t in range(c % 5 + 1)] + [(50, None, None, "x"), (50, 1, "user", "y" * 100000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as piece").repartition(7)
    got = {r.conv_id: r for r in chat.format_chats(df).collect()}
    assert len(got) == 13
    for c, r in got.items():
        turns = [(role or "", text or "") for i, t, role, text in sorted((x for x in rows if x[0] == c), key=lambda x: (x[1] is not None, x[1]))]
        assert chat.read_turns(r.text) == turns and r.n_turns == len(turns)
    assert chat.format_chats(df.limit(0)).count() == 0


def test_fingerprints_follow_edits():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 30, 300, 3000, 20000) for _ in range(5)]
    edited = [t[:len(t) // 2] + "XY" + t[len(t) // 2 + 1:] for t in texts]
    a, b = piecewise.fingerprints(pa.array(texts, pa.large_string())), piecewise.fingerprints(pa.array(edited, pa.large_string()))
    assert a == [piecewise.fingerprints(pa.array([t], pa.large_string()))[0] for t in texts]
    assert all(piecewise.likeness(x, y) > 0.8 for x, y in zip(a[5:], b[5:]))
    assert all(piecewise.likeness(x, y) < 0.55 for x, y in zip(a[5:], a[6:]))


def test_common_length():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(12))) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert piecewise.common_length(a, b) == table[-1][-1]


def test_fingerprint_columns(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x", "x")], "doc_id long, text string, print string")
    rows = piecewise.add_fingerprints(df, {"text": "print"}).withColumn("same", piecewise.likeness_of("print", "print")).collect()
    assert rows[0].print == rows[1].print != rows[2].print and all(r.same == 1 for r in rows)
    assert piecewise.add_fingerprints(df.limit(0), {"text": "print"}).count() == 0
