"""Filter interactions against applying the filters one after another."""

import itertools
import random
import re
from collections import Counter

from fleetledger.llm.filter_audit import audit_filters, document_failures

DOCS, LABELS = "doc_id long, text string, lang string, mask int", "doc_id long, quality int, toxic int"


def failures(docs):
    out = []
    for doc_id, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, *_ in docs)
        out.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                    "D": re.search("[#$%&*|]", text) is not None, "E": copy})
    return out


def expected(docs, labels):
    failed, parts = failures(docs), sorted({lang or "" for _, _, lang, _ in docs})
    good, toxic = ({i for i, *x in labels if x[at] == 1 and i is not None} for at in (0, 1))
    out, by_filter = {}, Counter()
    for part in parts:
        mine = [(doc[0], f) for doc, f in zip(docs, failed) if (doc[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                by_filter[part, name] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                                          sum(f[name] and sum(f.values()) == 1 for _, f in mine), sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {key: (*x, by_filter[key[0], key[1][key[2] - 1]]) for key, x in out.items()}


def test_every_order_and_step(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "Ab", "ABC"]
    texts = [None, "", " \n", "x", "x", "A#", "A" * 5000 + " b" * 300, "ü\x1cü " * 250, "a\x0bb\x0cc" * 200]
    texts += [rng.choice([" ", "\t", "\r\n "]).join(rng.choices(words[:rng.choice([40, 303])], k=rng.choice([10, 199, 200, 400])))
              + rng.choice(["", "", " #", "|"]) for _ in range(60)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None]), 1) for i in range(150)]
    docs += [(None, "x", "en", 1), (3, docs[3][1], "fr", 1), (3, "another text of the same id", "fr", 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 0), (None, 1, 1), (9999, 1, 1)]
    found = document_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    got = {(r[0], r[1], r[2]): tuple(r)[3:] for r in audit_filters(found).collect()}
    assert got == expected(docs, labels)


def test_chosen_orders_and_no_rows(spark):
    df = spark.createDataFrame([("x", 3, True, False), ("x", 2, False, True), ("x", 0, True, True)], "part string, mask int, good boolean, toxic boolean")
    got = sorted(tuple(r) for r in audit_filters(df, "AB", ["BA"]).collect())
    assert got == [("x", "BA", 1, 1, 2, 0, 1, 1, 1, 2), ("x", "BA", 2, 1, 0, 1, 0, 0, 0, 0)]
    assert audit_filters(df.limit(0)).count() == 0
