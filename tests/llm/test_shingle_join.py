"""The sketch join against a comparison of every pair."""

import random
import re
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from fleetledger.llm.components import components
from fleetledger.llm.shingle_join import COUNTER_BITS, KEY_BITS, _looked_up, _lookups, near_duplicates
from fleetledger.llm.tables import stored


def brute_force(rows, width=5, threshold=75):
    """Component of each id, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and (sets[a] or sets[b])
             and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def edited(words, rng, share):
    return [rng.choice(["alpha", "beta", "gamma"]) + str(rng.randrange(999)) if rng.random() < share else w for w in words]


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "'x' as set_id", "doc_id as id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, **options).collect()}
    assert got == brute_force(rows)


def test_copies_edits_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One  TWO"), (6, "one two three"), (7, "É x"), (8, "é x"),
            (9, "a b c d e f"), (10, "word " * 3000), (11, "word " * 5)]
    for base in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 20, 90, 300, 700, 1500]))]
        for share in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.06):
            rows.append((len(rows) + 100, " ".join(edited(words, rng, share))))
        rows.append((len(rows) + 100, " ".join(words[: int(len(words) * 0.78)])))
    check(spark, rows)


def test_large_groups_are_compared_across_their_components(spark):
    """A long shared passage with own words around it: under one key, mostly not similar, a few chains of links."""
    rng = random.Random(9)
    passage = [f"p{k}" for k in range(60)]
    rows = []
    for i in range(150):
        own = [f"o{i // 3 if i % 5 else i}x{k}" for k in range(rng.randrange(8, 26))]
        rows.append((i, " ".join(passage + own)))
    check(spark, rows, neighbours=1, block_rows=40)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(df).columns == ["doc_id", "n_shingles", "component_id"]
    assert near_duplicates(df).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components_of_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(40)] + [(None, 3), (5, 5)]
    label = {x: x for pair in links for x in pair if x is not None}
    for _ in label:
        for a, b in links:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a is not None and a != b for x in (a, b)}
    assert got == {x: label[x] for x in linked}


def test_lookup_keys_are_short_and_tell_sets_apart():
    """Lookups are most of what the join shuffles."""
    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(50)]
    levels = SimpleNamespace(value=np.zeros(1 << COUNTER_BITS, np.uint8))
    found = pa.Table.from_batches(_lookups(5, 75, "text", levels)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    keys = found["key"].to_numpy()
    assert 0 <= keys.min() and keys.max() < 1 << KEY_BITS <= 1 << 40
    assert len(np.unique(keys)) == len(keys) > 1000


def test_shuffled_keys_have_their_zero_bytes_first(spark):
    """Zero bytes between a key and its set would not compress with those that begin a row."""
    texts = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(200))) for i in range(50)], "id long, text string")
    levels = spark.sparkContext.broadcast(np.zeros(1 << COUNTER_BITS, np.uint8))
    keys = [r.key for r in _looked_up(texts, 5, 75, levels).collect()]
    assert len(set(keys)) == len(keys) > 1000
    assert all(k % (1 << 64 - KEY_BITS) == 0 for k in keys)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))
    before = shuffled()
    rows = stored(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before and rows.count() == 1000
