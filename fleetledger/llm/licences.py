"""Licences of files, from notices in their text and from licence files above them.

Every line of a file, the words around each mention of a licence, and the whole
text of a licence file are compared with known notices by the cosine of their
TF-IDF weights. A file without a notice has the licence of the nearest
directory above it that holds a licence file. All steps are DataFrame
operations; only the best notice of each passage is shuffled, never its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored

#: Opening or typical sentences of common licence notices, each with the words that it can't do without.
NOTICES = [
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "bsd 2", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "bsd simplified", "Licensed under the Simplified BSD License."),
    ("BSD-3-Clause", "redistribution", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "bsd", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "cc by nc", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "attribution sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "cc by sa", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "cc0", "Licensed under CC0 1.0 Universal."),
    ("EPL-2.0", "eclipse", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL", "general", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL", "general", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL", "affero", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("AGPL", "affero", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL", "lesser", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("LGPL", "lesser", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", "permission fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "permission charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "mit", "Released under the MIT License."),
    ("MPL-2.0", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((licence, f"spdx {needed}", f"SPDX-License-Identifier: {name}") for licence, needed, name in [
        ("Apache-2.0", "apache", "Apache-2.0"), ("BSD-2-Clause", "bsd 2", "BSD-2-Clause"), ("BSD-3-Clause", "bsd 3", "BSD-3-Clause"), ("CC-BY-4.0", "cc by", "CC-BY-4.0"),
        ("CC-BY-NC-4.0", "cc by nc", "CC-BY-NC-4.0"), ("CC-BY-SA-4.0", "cc by sa", "CC-BY-SA-4.0"), ("CC0-1.0", "cc0", "CC0-1.0"), ("EPL-2.0", "epl", "EPL-2.0"), ("GPL", "gpl", "GPL-3.0"),
        ("AGPL", "agpl", "AGPL-3.0"), ("LGPL", "lgpl", "LGPL-3.0"), ("ISC", "isc", "ISC"), ("MIT", "mit", "MIT"), ("MPL-2.0", "mpl", "MPL-2.0")]),
]
#: Each notice holds one of these words; a line without them can't be one.
ANCHOR = r"(?i)\b(licen[cs]ed?|permission|redistribut\w*)\b"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _literal_map(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def _best_notice(words: Column) -> Column:
    """The licence of the notice most like the words, and their cosine; notices with a missing word that they need don't count.

    Of equal scores the first licence by name wins; null if no notice is left.
    """
    counts = [Counter(re.findall("[a-z0-9]+", text.lower())) for *_, text in NOTICES]
    seen = Counter(w for c in counts for w in c)
    rarity = {w: 1 + math.log((1 + len(NOTICES)) / (1 + n)) for w, n in seen.items()}
    notices = []
    for (licence, needed, _), c in zip(NOTICES, counts):
        length = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in c.items()))
        notices.append(F.struct(F.lit(licence).alias("licence"), F.array(*[F.lit(w) for w in needed.split()]).alias("needed"),
                                _literal_map({w: n * rarity[w] ** 2 / length for w, n in c.items()}).alias("weights")))
    squares, unseen = _literal_map({w: r * r for w, r in rarity.items()}), (1 + math.log(1 + len(NOTICES))) ** 2

    def add_square(so_far: Column, word: Column) -> Column:
        # One more of a word that came n times before adds (n + 1)^2 - n^2 of its square; equal words follow each other.
        before = F.when(so_far.word == word, so_far.n).otherwise(0)
        return F.struct(word.alias("word"), (before + 1).alias("n"), (so_far.sum + (2 * before + 1) * F.coalesce(F.try_element_at(squares, word), F.lit(unseen))).alias("sum"))

    norm = F.sqrt(F.aggregate(F.sort_array(words), F.struct(F.lit("").alias("word"), F.lit(0).alias("n"), F.lit(0.0).alias("sum")), add_square).sum)
    product = lambda notice: F.aggregate(words, F.lit(0.0), lambda sum_, word: sum_ + F.coalesce(F.try_element_at(notice.weights, word), F.lit(0.0)))
    whole = F.filter(F.array(*notices), lambda notice: F.forall(notice.needed, lambda w: F.array_contains(words, w)))
    return F.array_min(F.transform(whole, lambda notice: F.struct((-F.round(product(notice) / norm, 9)).alias("low"), notice.licence.alias("licence"))))


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text", least: float = 0.6) -> DataFrame:
    """The licence of each file.

    Returns ``path``, ``licence``, ``score`` (cosine with the notice, of the inherited licence that of its file) and
    ``origin``: ``notice``, ``directory``, or null without a licence. Of equal scores the first licence by name wins; of
    several licence files in a directory that of the best score, then of the first path. Paths are unique, have ``/``
    between directories, and may be null, which means the top directory; other columns are ignored.
    """
    files = files.select(F.coalesce(F.col(path_column).cast("string"), F.lit("")).alias("path"), F.col(text_column).alias("text"))
    is_licence = F.col("path").rlike(LICENCE_FILE)
    lines = F.split("text", r"\R")
    passages = (files.where(F.col("text").rlike(ANCHOR))
                .select("path", F.explode(F.when(is_licence, F.concat(lines, F.array("text"))).otherwise(lines)).alias("passage"))
                .where(F.col("passage").rlike(ANCHOR)).select("path", F.explode(F.array(_words(F.col("passage")))).alias("words")))
    # Windows as long as each notice, with the mention where the notice has it; they also span line breaks.
    spans = sorted({(at, len(ws)) for *_, text in NOTICES for ws in [re.findall("[a-z0-9]+", text.lower())] for at, w in enumerate(ws) if re.search(ANCHOR, w)})
    # An explode of one element keeps a split from being repeated wherever its words are used.
    texts = files.where(F.col("text").rlike(ANCHOR)).select("path", F.explode(F.array(_words(F.col("text")))).alias("all"))
    mentions = F.filter(F.transform("all", lambda w, i: F.when(w.rlike(ANCHOR), i)), lambda i: i.isNotNull())
    windows = F.flatten(F.transform(mentions, lambda i: F.array(*[F.slice("all", F.greatest(i - at, F.lit(0)) + 1, F.lit(size)) for at, size in spans])))
    passages = passages.unionByName(texts.select("path", F.explode(windows).alias("words")))
    own = passages.groupBy("path").agg(F.min(_best_notice(F.col("words"))).alias("best")).where(F.col("best.low") <= -least)
    own = stored(own.select("path", F.col("best.licence").alias("licence"), (-F.col("best.low")).alias("score")), "notices")

    folder = lambda path: F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)
    holders = (own.where(is_licence).withColumn("above", folder("path")).groupBy("above")
               .agg(F.min(F.struct((-F.col("score")).alias("low"), "path", "licence")).alias("best"))
               .select("above", F.col("best.licence").alias("given"), (-F.col("best.low")).alias("given_score")))
    # Each directory once, with all that lie above it; then its files by a join on the directory.
    folders = files.select(folder("path").alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(holders, "above")
               .groupBy("folder").agg(F.max_by(F.struct("given", "given_score"), F.length("above")).alias("given")))
    return (files.select("path", folder("path").alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("licence", "given.given").alias("licence"), F.coalesce("score", "given.given_score").alias("score"),
                    F.when(F.col("licence").isNotNull(), "notice").when(F.col("given").isNotNull(), "directory").alias("origin")))
