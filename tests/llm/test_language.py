"""Cross-parsing against a plain search, odd texts, and held-out accuracy."""

import random

import numpy as np

from fleetledger.llm.language import LanguageModel, fit, held_out, identify, normalised
from fleetledger.llm.tables import read_table

SAMPLES = {"aa": ["Banana band, nab a bad cab; a dab"], "bb": ["cello yellow, hello mellow fellow"]}


def phrases(text, sample):
    """Longest phrases from left to right, by searching the sample."""
    clean = lambda t: "".join(chr(c) if c else " " for c in normalised(t))
    text, sample, count, at = clean(text + " "), clean(sample) + " ", 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_match_a_plain_search():
    model = LanguageModel(SAMPLES, 1000)
    rng = random.Random(3)
    texts = ["".join(rng.choice("abcdenlow ,.") for _ in range(rng.randrange(0, 300))) for _ in range(200)]
    got, size = model.phrases(texts)
    for text, row, n in zip(texts, got, size):
        assert n == sum(c.isalpha() for c in text)
        if n:
            assert row.tolist() == [phrases(text, SAMPLES[k][0]) for k in model.languages]


def test_languages_of_many_letters():
    """Made-up texts of common characters; each language has hundreds of letters, and the last two share some."""
    rng = random.Random(4)
    letters = {"ja": [chr(0x3041 + i) for i in range(80)] + [chr(0x4E00 + i) for i in range(150)], "ko": [chr(0xAC00 + 7 * i) for i in range(400)],
               "zh": [chr(0x4E00 + i) for i in range(600)], "en": list("abcdefghij")}
    words = {k: ["".join(rng.choices(v, k=rng.randrange(1, 4))) for _ in range(200)] for k, v in letters.items()}
    sample = {k: " ".join(rng.choices(v, k=1500)) for k, v in words.items()}
    model = LanguageModel({k: [v] for k, v in sample.items()}, 10_000)
    texts = {k: [" ".join(rng.choices(v, k=25)) for _ in range(10)] for k, v in words.items()}
    for language, found in texts.items():
        assert model.predict(found)[0] == [language] * 10
    mixed = [" ".join(rng.choices(sum(words.values(), ["\u0416\u0416"]), k=20)) for _ in range(30)]
    got, _ = model.phrases(mixed)
    assert got.tolist() == [[phrases(text, sample[k]) for k in model.languages] for text in mixed]


def test_odd_texts(spark):
    model = LanguageModel(SAMPLES, 1000)
    rows = [(1, None), (2, ""), (3, "12 !?\n"), (4, "a"), (5, "BANANA " * 4000), (6, "mellow fellow"), (7, "日本語"), (8, "mellow fellow")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as lang_pred", "0 as key")
    got = {r.doc_id: r for r in identify(df, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[5].lang_pred == "aa" and got[6].lang_pred == "bb"
    assert got[6].score == got[8].score and all(0 <= r.score <= 1 for r in got.values()) and got[7].lang_pred != "und"
    assert identify(df.limit(0), model).count() == 0
    assert np.all(np.array([r.score for r in identify(df, fit(df.limit(0).withColumn("lang", df.text))).collect()]) == 0)


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents").withColumn("held", held_out())
    model = fit(docs.where("not held"))
    rows = identify(docs.where("held and length(text) > 20"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
