"""The stages of the corpus pipeline on small and odd tables."""

from collections import Counter
from random import Random

import corpus_pipeline
from fleetledger.llm.tables import read_table


def test_stages_on_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs through the green wood"
    rows = [(1, text, "en", "a", 9), (2, text, None, "b", 9), (3, None, "en", "a", 0), (4, "12 34", None, None, 5), (5, "ein anderer Text", "de", None, 3),
            (6, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5] and kept.columns == docs.columns
    assert all(r.lang for r in kept.collect())
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, kept, "").collect()) == [1, 5]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_clear_predictions_correct_labels(spark):
    words = {"en": "the river runs through a green valley and we walk along with our old dog when evening comes".split(),
             "de": "der Fluss zieht durch ein weites Tal und wir gehen mit unserem alten Hund wenn es Abend wird".split()}
    random = Random(1)
    rows = [(i, " ".join(random.choices(words[lang], k=40)), lang) for i in range(800) for lang in [("en", "de")[i % 2]]]
    # Made-up wrong labels, on fewer texts than a sample could learn from.
    wrong = {i: "en" for i in range(1, 800, 100)}
    docs = spark.createDataFrame([(i, text, wrong.get(i, lang)) for i, text, lang in rows], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert all(got[i] == lang for i, _, lang in rows if i not in wrong)
    assert sum(got[i] == "de" for i in wrong) >= len(wrong) / 2


def test_whole_run(spark, sf0001):
    docs = {r.doc_id: r for r in read_table(spark, sf0001, "documents").collect()}
    got = corpus_pipeline.run(spark, sf0001).collect()
    assert got and all(r.ids and r.doc_id in docs for r in got)
    assert max(Counter(r.doc_id for r in got).values()) <= 3
