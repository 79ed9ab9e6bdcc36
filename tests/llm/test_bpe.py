"""Encoding against the vocabulary's own library, and the automaton against a dictionary."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm import bpe
from fleetledger.llm.tables import tokenizer_file

tokenizers = pytest.importorskip("tokenizers")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ODD = ["", " ", "  a", "a  ", "\n's", "it's 'tis ' s \"'s' 'll'd we've", "a b　 c", "aaaaaaa aaa", "x<|endoftext|>y <|endoftext|>", "<|endoftext|>",
       "<|endoftext|><|endoftext|>", "12ab³½ é́ 日本語 \U0001f600!", "tab\t\tx \r\n  end \n", "'", "a'", "'s", "\x1c\x85​", "word " * 5000, " \n x"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def lexicon(vocabulary):
    words = [b" the", b" he", b"the", b" a", b"'s", b"word", b" word", b"a"]
    return bpe.compile_lexicon(words, [vocabulary.merge(np.frombuffer(w, np.uint8), np.array([0]), np.array([len(w)]))[0] for w in words])


def test_odd_texts(vocabulary, reference, lexicon):
    got = bpe.encode_texts(pa.array(ODD, pa.large_string()), vocabulary, lexicon).to_pylist()
    assert got == [e.ids for e in reference.encode_batch(ODD, add_special_tokens=False)]
    assert [vocabulary.text(np.array(x, np.int64)).decode() for x in got] == ODD


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("'stredmvl \n aAb1<|>."), st.characters(codec="utf-8", exclude_categories=["Cn", "Co"]))), max_size=6))
def test_any_text(vocabulary, reference, lexicon, texts):
    got = bpe.encode_texts(pa.array(texts, pa.large_string()), vocabulary, lexicon).to_pylist()
    assert got == [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]


@given(st.sets(st.binary(min_size=1, max_size=5), max_size=40), st.lists(st.binary(max_size=5), min_size=1, max_size=20))
def test_lexicon_holds_its_words_and_no_others(tmp_path_factory, words, others):
    words = sorted(words)
    path = str(tmp_path_factory.mktemp("lexicon") / "words")
    bpe.save_lexicon(bpe.compile_lexicon(words[::-1], [np.array([len(w), 7]) for w in words[::-1]]), path)
    asked = [*words, *others]
    ends = np.cumsum([0, *map(len, asked)])
    got = bpe.look_up(bpe.map_lexicon(path), np.frombuffer(b"".join(asked), np.uint8), ends[:-1], ends[1:])
    assert got.tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_frame_round_trip(spark, reference):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None] * 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(df, path), path).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i].ids == reference.encode(text or "", add_special_tokens=False).ids and got[i].decoded == (text or "")
    assert bpe.encode(df.limit(0), path).count() == 0
