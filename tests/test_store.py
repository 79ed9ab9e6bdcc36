"""Published tables: keyed changes, parts replaced one by one, and writers at the same time."""

import pytest
from pyspark.sql import functions as F

from fleetledger.sources import ingest, store

ROWS = "k bigint, n int, v string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changes_give_the_table_that_an_upsert_gives(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame([(k, n, "old") for k in range(300) for n in (1, 2)] + [(None, 1, "old"), (-5, None, "old")], ROWS)
    batches = [spark.createDataFrame(rows, ROWS) for rows in (
        [(5, 1, "a"), (5, 1, "a"), (9000, 1, "new")], [(5, 1, "b"), (5, 2, "b"), (None, 1, "c"), (-5, None, "c")], [])]
    store.publish_keyed(spark, base, root, "t", ("k", "n"), rows_per_part=60)
    expected = base
    for batch in batches:
        folder, stored = store.write_changes(batch, root, "t")
        assert rows_of(store.read_published(spark, root, "t")) == rows_of(expected) and stored.count() == batch.count()
        store.add_changes(spark, root, "t", folder)
        expected = ingest.upsert_by_key(expected, batch, ("k", "n"))
        assert rows_of(store.read_published(spark, root, "t")) == rows_of(expected)

    before = store.newest_pointer(spark, root, "t").parts
    assert store.compact(spark, root, "t", least=4) == set()
    touched = store.compact(spark, root, "t")
    after = store.newest_pointer(spark, root, "t")
    assert rows_of(store.read_published(spark, root, "t")) == rows_of(expected) and after.changes == []
    assert len(touched) == 4 and {p for p in after.parts if after.parts[p] != before.get(p)} == touched
    assert store.compact(spark, root, "t") == set()


def test_a_full_load_is_stored_as_it_came_until_changes_are_folded_in(spark, tmp_path):
    root, spec = str(tmp_path), ingest.TableSpec("t", ("k", "n"), "at")
    base = spark.createDataFrame([(k, n, "old") for k in range(300) for n in (1, 2)] + [(None, 1, "old")], ROWS)
    loaded = ingest.refresh_tables(spark, {"t": base.selectExpr("*", "timestamp_ntz '2026-01-01' as at")}, root, specs=[spec], tenant=None, force_full=("t",))
    assert loaded.ok and set(store.newest_pointer(spark, root, "t").parts) == {store.AS_LOADED}

    store.publish_keyed(spark, base, root, "u", ("k", "n"), rows_per_part=60, as_loaded=True)
    batch = spark.createDataFrame([(5, 1, "a"), (5, 1, "a"), (9000, 1, "new"), (None, 1, "c")], ROWS)
    near = store.read_near(spark, root, "u", batch.where("k = 5"))
    assert 0 < near.count() < 100 and near.where("k = 5").count() == 2
    store.add_changes(spark, root, "u", store.write_changes(batch, root, "u")[0])
    expected = rows_of(ingest.upsert_by_key(base, batch, ("k", "n")))
    assert rows_of(store.read_published(spark, root, "u")) == expected
    touched = store.compact(spark, root, "u")
    parts = store.newest_pointer(spark, root, "u").parts
    assert rows_of(store.read_published(spark, root, "u")) == expected and set(parts) == touched and len(parts) > 5

    store.publish_keyed(spark, base, root, "u", ("k", "n"), rows_per_part=60, as_loaded=True)
    changed = base.withColumn("v", F.when(F.col("k") == 7, "b").otherwise(F.col("v")))
    store.replace_near(spark, changed, root, "u", base.where("k = 7"))
    assert rows_of(store.read_published(spark, root, "u")) == rows_of(changed)


def test_changes_that_arrive_during_a_compaction_stay(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), store._write_parts
    table = lambda *rows: spark.createDataFrame(rows, ROWS)

    def add(row):
        store.add_changes(spark, root, "t", store.write_changes(table(row), root, "t")[0])

    def compact_while(other):
        with monkeypatch.context() as during:
            during.setattr(store, "_write_parts", lambda *args: (during.undo(), other(), write(*args))[-1])
            store.compact(spark, root, "t")

    store.publish_keyed(spark, table((1, 1, "a"), (2, 1, "a")), root, "t", ("k",))
    add((1, 1, "b"))
    compact_while(lambda: add((2, 1, "c")))
    assert rows_of(store.read_published(spark, root, "t")) == [(1, 1, "b"), (2, 1, "c")]
    with pytest.raises(store.Outdated):
        compact_while(lambda: store.publish_keyed(spark, table((7, 7, "d")), root, "t", ("k",)))
    assert rows_of(store.read_published(spark, root, "t")) == [(7, 7, "d")]


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([(1, 1, "x"), (2, 2, "x"), (3, 3, None)], ROWS)
    part = "coalesce(v, 'none') || n as _part"
    store.publish_parts(spark, df.selectExpr("*", part), root, "t")
    first = store.newest_pointer(spark, root, "t").parts
    store.publish_parts(spark, df.where("n = 2").selectExpr("k + 10 as k", "n", "v", part), root, "t", only=["x1", "x2"])
    last = store.newest_pointer(spark, root, "t").parts
    assert rows_of(store.read_published(spark, root, "t")) == [(12, 2, "x"), (3, 3, None)]
    assert set(last) == {"x2", "none3"} and last["none3"] == first["none3"]
    assert rows_of(store.read_parts(spark, root, "t", {"none3", "x1"})) == [(3, 3, None)]
    store.publish_parts(spark, df.limit(0).selectExpr("*", part), root, "empty")
    assert store.read_published(spark, root, "empty").columns == df.columns


def test_only_one_writer_takes_a_number(spark, tmp_path):
    root, tries = str(tmp_path), []

    def change(last):
        tries.append(last.get("number"))
        if len(tries) == 1:
            store.add_pointer(spark, root, "t", lambda last: {"version": "faster"})
        return {"version": "slower"}

    store.add_pointer(spark, root, "t", change)
    newest = store.newest_pointer(spark, root, "t")
    assert tries == [None, 1] and (newest.version, newest.parent, newest.number) == ("slower", "faster", 2)
    with pytest.raises(store.Outdated):
        store.must_follow(1)(newest.asDict())
