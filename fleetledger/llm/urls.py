"""Filtering web addresses by rules and by a weighted vocabulary.

An Aho-Corasick automaton finds the terms of the vocabulary in host and path
in one pass. A term counts only as a whole word. One strict term rejects an
address; soft terms reject it when several different ones occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that reject an address alone.
STRICT = ["casino", "porn", "porno", "xxx", "viagra", "cialis", "escort", "jackpot", "sportsbook", "malware", "phishing", "warez", "hentai", "camgirls"]
#: Words that reject an address when several occur.
SOFT = ["ad", "ads", "adserver", "affiliate", "banner", "bet", "bets", "betting", "bonus", "cheap", "click", "clicks", "coupon", "crack", "deals", "discount", "farm",
        "free", "gamble", "keygen", "loan", "loans", "lottery", "meds", "nude", "payday", "pharmacy", "pills", "poker", "popup", "promo", "replica", "sex", "sexy",
        "slots", "spam", "spins", "track", "tracker", "tracking", "traffic", "win", "winner"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, part: int) -> Column:
    """Host (1), with A-Z in lower case, or path (2) of an address; empty for a null one or one without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return F.translate(found, UPPER, LOWER) if part == 1 else found


def longest_rule(host: str, path: str, rules: dict[str, str], lengths: list[int]) -> str | None:
    """The longest rule whose host is the address's or a parent of it, and whose path begins the address's."""
    best, at = None, 0
    while host:
        for n in lengths:
            rule = host[at:] + path[:n]
            if n <= len(path) and rule in rules and (best is None or len(rule) > len(best)):
                best = rule
        at = host.find(".", at) + 1
        if not at:
            return best
    return best


def rejected(texts: list[str], terms: ahocorasick.Automaton, soft_terms: int) -> list[bool]:
    """Whether each text holds a strict term or ``soft_terms`` different soft ones, as whole words."""
    out = []
    for text in texts:
        soft, strict = set(), False
        for end, (term, is_strict) in terms.iter(text):
            start = end - len(term) + 1
            if (start == 0 or not text[start - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
                strict |= is_strict
                soft.add(term)
        out.append(strict or len(soft) >= soft_terms)
    return out


def judge(pages: DataFrame, rules: dict[str, str], url_column: str = "url", strict: list[str] = STRICT, soft: list[str] = SOFT,
          soft_terms: int = 2) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each address; columns of these names are replaced.

    ``rules`` maps a host and the beginning of a path, written together as in ``example.org/en/``, to a verdict. A
    rule holds for subdomains too; of several the longest decides, and ``rule`` names it. Without a rule, ``rule`` is
    null and the words of host and path decide. A null address, or one without ``://``, is allowed.
    """
    names = [n for n in pages.columns if n not in ("host", "path", "rule", "verdict")]
    lengths = sorted({len(r) - (r.find("/") if "/" in r else len(r)) for r in rules})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for words, is_strict in ((soft, False), (strict, True)):
            for term in words:
                terms.add_word(term, (term, is_strict))
        terms.add_word("\0", ("\0", False))  # an automaton needs a word
        terms.make_automaton()
        for batch in batches:
            host, path = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            found = [longest_rule(h, p, rules, lengths) for h, p in zip(host, path)]
            bad = rejected([(h + p).lower() for h, p in zip(host, path)], terms, soft_terms)
            verdict = [rules[r] if r is not None else "block" if b else "allow" for r, b in zip(found, bad)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names, "rule", "verdict"])

    parsed = pages.select(*names, url_part(F.col(url_column), 1).alias("host"), url_part(F.col(url_column), 2).alias("path"))
    return parsed.mapInArrow(run, T.StructType([*parsed.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]))
