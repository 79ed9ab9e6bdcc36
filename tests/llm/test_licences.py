"""Notices in files and licences of the directories above them."""

import math
import random
import re
from collections import Counter

from fleetledger.llm.licences import NOTICES, scan_licences


def test_notices_and_directories(spark):
    prose = "Some words of no interest.\n" * 500
    rows = [("LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/LICENSE.txt", prose + "Released under the MIT License.\n"), ("a/b/COPYING", prose),
            ("a/b/c.py", prose), ("a/d.py", "This work is licensed under the GNU General Public License, version 2.\r\n" + prose), ("x/y/z/w.py", None), ("top.txt", ""),
            ("ab/e.py", "You need a license to drive."), (None, "x"), ("a/b/copy.py", "RELEASED UNDER THE MIT LICENSE"), ("a/b/two.py", "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")]
    df = spark.createDataFrame(rows, "path string, text string").selectExpr("*", "'x' as licence", "1 as word")
    got = {r.path: (r.licence, r.origin) for r in scan_licences(df).collect()}
    assert got == {"LICENSE": ("Apache-2.0", "notice"), "a/LICENSE.txt": ("MIT", "notice"), "a/b/COPYING": ("MIT", "directory"), "a/b/c.py": ("MIT", "directory"),
                   "a/d.py": ("GPL", "notice"), "x/y/z/w.py": ("Apache-2.0", "directory"), "top.txt": ("Apache-2.0", "directory"), "ab/e.py": ("Apache-2.0", "directory"),
                   "": ("Apache-2.0", "directory"), "a/b/copy.py": ("MIT", "notice"), "a/b/two.py": ("CC-BY-NC-4.0", "notice")}
    assert scan_licences(df.limit(0)).count() == 0
    assert [r.licence for r in scan_licences(df.where("path = 'a/b/c.py'")).collect()] == [None]


def test_notices_among_other_words(spark):
    texts = {"/*! jQuery UI - v1.12.1 | (c) jQuery Foundation and other contributors | Released under the MIT license */": "MIT",
             "Copyright 2020 The Authors. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "# SPDX-License-Identifier: LGPL-3.0": "LGPL", "# SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "LGPL", "Some code, licensed under the GNU Affero\n * General Public License, version 3": "AGPL",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0", "All of it is licensed under CC0 1.0 Universal.": "CC0-1.0",
             "Released under the Foo License.": None, "He lost his driving license and asked for permission to walk home.": None}
    df = spark.createDataFrame([(f"{i}.txt", text) for i, text in enumerate(texts)], "path string, text string")
    got = {r.path: r.licence for r in scan_licences(df).collect()}
    assert got == {f"{i}.txt": licence for i, licence in enumerate(texts.values())}


def best_cosine(text, least=0.6):
    """Highest cosine of any line, or window around a mention, with a notice whose needed words it holds; then the licence."""
    words = lambda x: re.findall("[a-z0-9]+", x.lower())
    known = [(licence, needed.split(), Counter(words(t))) for licence, needed, t in NOTICES]
    seen = Counter(w for *_, c in known for w in c)
    weigh = lambda c: {w: n * (1 + math.log((1 + len(NOTICES)) / (1 + seen[w]))) for w, n in c.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    mention = re.compile(r"(licen[cs]ed?|permission|redistribut\w*)$")
    flat = words(text)
    passages = [words(line) for line in re.split(r"\r\n|[\n\r\x0b\x0c\x85\u2028\u2029]", text)]
    spans = {(at, len(ws)) for *_, t in NOTICES for ws in [words(t)] for at, w in enumerate(ws) if mention.match(w)}
    passages += [flat[max(i - at, 0):max(i - at, 0) + size] for i, w in enumerate(flat) if mention.match(w) for at, size in spans]
    found = []
    for passage in passages:
        a = weigh(Counter(passage))
        for licence, needed, c in known:
            if all(w in a for w in needed) and any(mention.match(w) for w in passage):
                b = weigh(c)
                found.append((-round(sum(x * b.get(w, 0) for w, x in a.items()) / length(a) / length(b), 9), licence))
    low, licence = min(found, default=(0, None))
    return (licence, -low) if -low >= least else (None, None)


def test_scores_equal_a_plain_cosine(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        notice = rng.choice(NOTICES)[2].split()
        for _ in range(rng.randrange(4)):
            notice[rng.randrange(len(notice))] = rng.choice(["license", "the", "MIT", "foo", "general", "public", "software"])
        texts.append(" ".join(rng.choices(["a", "word", "license", "the", "\n"], k=rng.randrange(12)) + notice + rng.choices(["of", "this", "\n", "GNU"], k=rng.randrange(12))))
    got = scan_licences(spark.createDataFrame([(f"d{i}/{i}.txt", t) for i, t in enumerate(texts)], "path string, text string")).collect()
    found = {int(r.path.split("/")[0][1:]): (r.licence, r.score) for r in got}
    for i, text in enumerate(texts):
        licence, score = best_cosine(text)
        assert found[i][0] == licence and (score is None or abs(found[i][1] - score) < 1e-8), text
