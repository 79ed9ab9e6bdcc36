"""Versioned Parquet tables with a published pointer.

A table lives under ``<root>/<name>/``; each write goes to a new folder and
only then is a numbered pointer added under ``_current``; the highest number
counts and no pointer is ever overwritten. So readers never see a half-written
table, a crash leaves the last version in place, and a job never overwrites a
path it is reading. A pointer is added only if nobody else took its number;
who loses starts again from the newest one, so writers at the same time lose
nothing. Paths are plain Hadoop paths, so the same code runs on a shared
cluster filesystem.

There are three kinds of tables. A plain one is replaced as a whole. One made
of parts, such as months, can have single parts replaced. A keyed one is made
of key ranges, and takes changes as small folders beside them: a reader sees
the newest row of every key, and ``compact`` folds the changes into the ranges
they touch. A keyed table can also begin as its rows came; the first
``compact`` then deals them to their ranges.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = ("number", "version", "parent", "row_schema", "keys", "width", "parts", "changes", "mark")
#: Rows of a key range when a keyed table is laid out, and folders of changes after which they are folded in.
ROWS_PER_PART, MOST_CHANGES = 5_000_000, 16
#: The only part of a keyed table whose rows aren't dealt to key ranges yet.
AS_LOADED = "loaded"


class Outdated(Exception):
    """The table has changed since it was read."""


def _table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if nothing lies at ``path``; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


# --- pointers -----------------------------------------------------------------

def _pointer_path(root: str, name: str, number: int) -> str:
    return f"{_table_dir(root, name)}/_current/{number:020d}.json"


def newest_pointer(spark: SparkSession, root: str, name: str) -> Row | None:
    """The pointer of highest number. Numbers have no gaps, so a few looks find the last one, without a Spark job."""
    fs, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    files = fs.Path(root).getFileSystem(conf)
    there = lambda number: files.exists(fs.Path(_pointer_path(root, name, number)))
    if not there(1):
        return None
    last, missing = 1, 2
    while there(missing):
        last, missing = missing, 2 * missing
    while missing - last > 1:
        middle = (last + missing) // 2
        last, missing = (middle, missing) if there(middle) else (last, middle)
    stream = files.open(fs.Path(_pointer_path(root, name, last)))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Row(**{**dict.fromkeys(POINTER), **json.loads(text)})


def _write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that nobody else wrote; False if there is one. The rename is a single step on a cluster filesystem."""
    fs, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    folder, name = path.rsplit("/", 1)
    target, draft = fs.Path(path), fs.Path(f"{folder}/.{name}-{uuid.uuid4().hex}")
    files = draft.getFileSystem(conf)
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    never_replace = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        fs.FileContext.getFileContext(files.makeQualified(target).toUri(), conf).rename(draft, target, never_replace)
        return True
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise


def add_pointer(spark: SparkSession, root: str, name: str, change: Callable[[dict], dict]) -> None:
    """Add the pointer that ``change`` makes of the newest one (empty if there is none), again if someone else was faster.

    ``change`` raises ``Outdated`` if what was written no longer fits.
    """
    while True:
        last = newest_pointer(spark, root, name)
        last = last.asDict() if last else {}
        number = last.get("number", 0) + 1
        if _write_new(spark, _pointer_path(root, name, number), json.dumps({**change(last), "number": number, "parent": last.get("version")})):
            return


def must_follow(number: int | None) -> Callable[[dict], None]:
    """A check that the newest pointer is still the one that was read."""
    def check(last: dict) -> None:
        if last.get("number") != number:
            raise Outdated(f"pointer {last.get('number')} has followed {number}")
    return check


# --- reading ------------------------------------------------------------------

def _rows(spark: SparkSession, table: str, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
    paths = [f"{table}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merged(base: DataFrame, changes: list[DataFrame], keys: list[str]) -> DataFrame:
    """Rows of ``base`` and of all changes whose key no later change has. Null keys never match; without keys all rows count."""
    columns = base.columns
    if not changes or not keys:
        return reduce(DataFrame.unionByName, changes, base)
    stacked = reduce(DataFrame.unionByName, [c.withColumn("_change", F.lit(i)) for i, c in enumerate(changes)])
    newest = stacked.groupBy(*keys).agg(F.max("_change").alias("_newest"))
    kept = stacked.join(newest, keys, "left").where("_newest is null or _change = _newest") if len(changes) > 1 else stacked
    return base.join(newest, keys, "left_anti").select(columns).unionByName(kept.select(columns))


def _read(spark: SparkSession, root: str, name: str, pointer: Row, only: set[str] | None = None) -> DataFrame:
    table = _table_dir(root, name)
    if pointer["row_schema"] is None:
        return spark.read.parquet(f"{table}/{pointer['version']}")
    schema = T.StructType.fromJson(json.loads(pointer["row_schema"]))
    as_loaded = AS_LOADED in (pointer["parts"] or {})
    parts = {part: folder for part, folder in (pointer["parts"] or {}).items() if only is None or as_loaded or part in only}
    base = _rows(spark, table, schema, [f"{folder}/_part={part}" for part, folder in sorted(parts.items())])
    if as_loaded and only is not None:
        base = base.where(_range_of(pointer["keys"][0], pointer["width"]).isin(*only))
    return _merged(base, [_rows(spark, table, schema, [c]) for c in pointer["changes"] or []], pointer["keys"] or [])


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table as its newest pointer has it, or None if there is no such table."""
    pointer = newest_pointer(spark, root, name)
    return None if pointer is None else _read(spark, root, name, pointer)


def read_parts(spark: SparkSession, root: str, name: str, parts: Iterable[str]) -> DataFrame:
    """Only the named parts of a table made of parts."""
    return _read(spark, root, name, newest_pointer(spark, root, name), set(parts))


def read_near(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Of a keyed table, the key ranges in which ``rows`` have keys, changes included; the other ranges aren't read.

    From a table that isn't dealt to ranges yet, their rows are filtered.
    """
    pointer = newest_pointer(spark, root, name)
    return _read(spark, root, name, pointer, _parts_of(rows, _range_of(pointer["keys"][0], pointer["width"])))


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return newest_pointer(spark, root, name) is not None


# --- writing ------------------------------------------------------------------

def _new_folder(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str, *by: str) -> None:
    """Write a new folder. Stored rows are written once and read often, so they are packed tighter than Spark does by default."""
    df.write.option("compression", "zstd").parquet(path, partitionBy=list(by) or None)


def publish(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of a plain table and add a pointer to it."""
    version = _new_folder("v")
    path = f"{_table_dir(root, name)}/{version}"
    _write(df, path)
    add_pointer(spark, root, name, lambda last: {"version": version})
    return path


def append(df: DataFrame, root: str, name: str) -> None:
    """Append rows to an append-only table (the run log)."""
    df.write.mode("append").parquet(_table_dir(root, name))


def _parts_of(rows: DataFrame, part: Column) -> set[str]:
    return {r[0] for r in rows.select(part).distinct().collect()}


def by_part(df: DataFrame) -> DataFrame:
    """Bring the rows of each ``_part`` together; one of very many rows is split over several tasks."""
    return df.hint("rebalance", "_part")


def _write_parts(df: DataFrame, root: str, name: str) -> tuple[str, dict[str, str]]:
    """Write rows by their ``_part``. Returns the new folder, and it for each part written."""
    folder = _new_folder("p")
    path = f"{_table_dir(root, name)}/{folder}"
    _write(df, path, "_part")
    written = df.sparkSession.read.schema("_part string").parquet(path).distinct().collect()
    return folder, {r[0]: folder for r in written}


def publish_parts(spark: SparkSession, df: DataFrame, root: str, name: str, only: Iterable[str] | None = None,
                  hidden: Iterable[str] = (), together: bool = False) -> DataFrame:
    """Write a table made of the parts that the text column ``_part`` names, or replace the parts ``only`` of one.

    ``df`` then holds all rows of these parts and no others; a part without rows goes. Readers don't see ``_part``, nor the
    columns ``hidden``. Returns the rows written, with these columns: what is derived from each of them alone can be
    published without a shuffle, as the rows of a part lie ``together`` already.
    """
    folder, written = _write_parts(df if together else by_part(df), root, name)

    def change(last: dict) -> dict:
        kept = {} if only is None else {p: f for p, f in (last.get("parts") or {}).items() if p not in set(only)}
        return {"version": folder, "row_schema": df.drop("_part", *hidden).schema.json(), "parts": {**kept, **written}}

    add_pointer(spark, root, name, change)
    return spark.read.schema(df.schema).parquet(f"{_table_dir(root, name)}/{folder}")


def _range_of(key: str, width: int) -> Column:
    """The key range of a whole-number key; null keys have their own."""
    return F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("string"), F.lit("none"))


def publish_keyed(spark: SparkSession, df: DataFrame, root: str, name: str, keys: Iterable[str], mark: str | None = None,
                  rows_per_part: int = ROWS_PER_PART, as_loaded: bool = False) -> None:
    """Write a whole table that takes changes by ``keys``, the first of which is a whole number that cuts it into ranges.

    With ``as_loaded`` the rows are stored as they come, without a shuffle. They are dealt to their ranges when changes are
    first folded in, which rewrites the table anyway if they are spread over it.
    """
    keys = list(keys)
    size = df.agg(F.count("*").alias("rows"), F.percentile_approx(keys[0], [0.01, 0.99]).alias("most")).first()
    span = size.most[1] - size.most[0] + 1 if size.most else 1
    width = max(1, int(span * rows_per_part // max(1, size.rows)))
    if as_loaded:
        folder = _new_folder("p")
        parts = {AS_LOADED: folder}
        _write(df, f"{_table_dir(root, name)}/{folder}/_part={AS_LOADED}")
    else:
        folder, parts = _write_parts(by_part(df.withColumn("_part", _range_of(keys[0], width))), root, name)
    add_pointer(spark, root, name, lambda last: {"version": folder, "row_schema": df.schema.json(), "keys": keys, "width": width,
                                                 "parts": parts, "changes": [], "mark": mark})


def write_changes(df: DataFrame, root: str, name: str) -> tuple[str, DataFrame]:
    """Store rows beside a table without showing them to its readers yet; returns their folder and the stored rows."""
    folder = _new_folder("c")
    path = f"{_table_dir(root, name)}/{folder}"
    _write(df, path)
    return folder, df.sparkSession.read.schema(df.schema).parquet(path)


def add_changes(spark: SparkSession, root: str, name: str, folder: str, mark: str | None = None,
                check: Callable[[dict], None] = lambda last: None) -> None:
    """Let readers of a keyed table see stored changes: rows of the same keys go, all rows of the folder count.

    ``mark`` is kept in the pointer; ``check`` may raise ``Outdated``.
    """
    def change(last: dict) -> dict:
        check(last)
        return {**last, "version": folder, "changes": [*(last["changes"] or []), folder], "mark": mark or last.get("mark")}

    add_pointer(spark, root, name, change)


def replace_near(spark: SparkSession, df: DataFrame, root: str, name: str, rows: DataFrame) -> None:
    """Make a keyed table equal ``df`` in the key ranges in which ``rows`` have keys; other ranges keep their files.

    Raises ``Outdated`` if somebody changes the table meanwhile.
    """
    compact(spark, root, name, least=0)
    pointer = newest_pointer(spark, root, name)
    part = _range_of(pointer["keys"][0], pointer["width"])
    ranges = _parts_of(rows, part)
    folder, written = _write_parts(by_part(df.withColumn("_part", part).where(F.col("_part").isin(*ranges))), root, name)
    check = must_follow(pointer["number"])

    def change(last: dict) -> dict:
        check(last)
        return {**last, "version": folder, "parts": {**{p: f for p, f in (last["parts"] or {}).items() if p not in ranges}, **written}}

    add_pointer(spark, root, name, change)


def compact(spark: SparkSession, root: str, name: str, least: int = 1) -> set[str]:
    """Fold the changes of a keyed table into the key ranges they touch, if there are ``least`` folders of them.

    Other ranges keep their files, and changes that arrive meanwhile stay beside the table. Rows stored as they were loaded
    are all dealt to their ranges, with ``least`` 0 even if there are no changes. Returns the ranges written.
    """
    pointer = newest_pointer(spark, root, name)
    folded, before = list(pointer["changes"] or []), pointer["parts"] or {}
    as_loaded = AS_LOADED in before
    if len(folded) < least or not (folded or as_loaded):
        return set()
    part, schema = _range_of(pointer["keys"][0], pointer["width"]), T.StructType.fromJson(json.loads(pointer["row_schema"]))
    touched = None if as_loaded else _parts_of(_rows(spark, _table_dir(root, name), schema, folded), part)
    folder, written = _write_parts(by_part(_read(spark, root, name, pointer, touched).withColumn("_part", part)), root, name)
    touched = set(written) if as_loaded else touched

    def change(last: dict) -> dict:
        now = last.get("parts") or {}
        if last["changes"][:len(folded)] != folded or any(now.get(p) != before.get(p) for p in touched | {AS_LOADED}):
            raise Outdated("someone else has rewritten the table")
        kept = {p: f for p, f in now.items() if p != AS_LOADED}
        return {**last, "version": folder, "parts": {**kept, **written}, "changes": last["changes"][len(folded):]}

    add_pointer(spark, root, name, change)
    return touched
