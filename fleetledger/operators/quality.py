"""Profiling and data-quality checks of landed tables.

Profiles are computed in a few passes over the whole table, whatever its
width: one typed aggregate for NULL counts and ranges, then distinct values
over the table unpivoted to one row for each column and value. Whole numbers
and dates become bitmaps before the shuffle, so only other columns shuffle
their values.
Per-column top-k lists use a ``row_number`` filter, which Spark turns into
a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_RANGE_TYPES = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)
_TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def _profiled_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if not f.name.startswith("_")]


def _long_values(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """The table as (column_name, value text) rows, NULL values dropped."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
                      for f in fields])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def _value_counts(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    return _long_values(df, fields).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))


#: Values that one bitmap of Spark's bitmap functions tells apart, and the bytes it takes.
BITMAP_VALUES, BITMAP_BYTES = 32768, 4096


def _as_number(f: T.StructField) -> Column | None:
    """A whole number for each value of the column, if its type has one."""
    if isinstance(f.dataType, T.IntegralType):
        return F.col(f.name).cast("bigint")
    return F.unix_date(f.name).cast("bigint") if isinstance(f.dataType, T.DateType) else None


def _bitmap_counts(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Exact distinct counts of whole-number columns; each task sends a bitmap for a range of values instead of the values."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_number(f).alias("value")) for f in fields])
    bitmaps = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
               .groupBy("column_name", F.bitmap_bucket_number("value").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("value")).alias("bits")))
    return bitmaps.groupBy("column_name").agg(F.sum(F.bitmap_count("bits")).alias("distinct_count"))


def column_profile(df: DataFrame, quick: bool = False) -> DataFrame:
    """Per column: type, NULL count and share, exact distinct count, range.

    Quick mode stops at NULL counts. Range (as text) is given for numeric,
    date and timestamp columns only.

    The aggregate row of all columns passes through the driver. It tells how
    widely whole numbers spread: bitmaps count a column if they take no more
    room than its values would, as for ids given in sequence.
    """
    fields = _profiled_fields(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        if not quick and isinstance(f.dataType, _RANGE_TYPES):
            aggs += [F.min(f.name).cast("string").alias(f"lo{i}"), F.max(f.name).cast("string").alias(f"hi{i}")]
            if (number := _as_number(f)) is not None:
                aggs.append((F.max(number).cast("decimal(20,0)") - F.min(number)).alias(f"spread{i}"))
    found = df.agg(*aggs).first().asDict()
    rows, dense = [], []
    for i, f in enumerate(fields):
        rows.append((f.name, f.dataType.simpleString(), found["rows"], found[f"n{i}"], found.get(f"lo{i}"), found.get(f"hi{i}")))
        spread = found.get(f"spread{i}")
        if spread is not None and spread / BITMAP_VALUES * BITMAP_BYTES <= 8 * found["rows"] + BITMAP_BYTES:
            dense.append(f)
    profile = df.sparkSession.createDataFrame(rows, "column_name string, data_type string, rows bigint, null_count bigint, min_value string, max_value string")
    profile = profile.withColumn("null_pct", F.when(F.col("rows") == 0, 0.0).otherwise(F.round(F.col("null_count") * 100.0 / F.col("rows"), 2)))
    columns = ["column_name", "data_type", "null_count", "null_pct", "distinct_count", "min_value", "max_value"]
    if quick:
        return profile.withColumn("distinct_count", F.lit(None).cast("bigint")).select(columns)
    others = [f for f in fields if f not in dense]
    counts = [_bitmap_counts(df, dense)] if dense else []
    if others:
        counts.append(_value_counts(df, others).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (profile.join(F.broadcast(reduce(DataFrame.union, counts)), "column_name", "left")
            .withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint")).select(columns))


def approx_column_profile(df: DataFrame, exact_below: int = 200, rsd: float = 0.01) -> DataFrame:
    """Exact NULL counts and approximate distinct counts, exact when small.

    The table is unpivoted to (column, value) and each column gets one
    HyperLogLog++ sketch (``approx_count_distinct``, 1 % standard error,
    so the 5 % bound holds at five standard errors). Columns estimated
    below ``exact_below`` are then counted exactly from the same long
    rows, so small cardinalities are never off by a hash collision.
    Everything stays lazy; no estimate passes through the driver.
    """
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
                      for f in fields])
    long = df.select(F.inline(pairs))
    est = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("null_count"),
                                          F.approx_count_distinct("value", rsd).alias("_approx"))
    small = est.where(F.col("_approx") < exact_below).select("column_name")
    exact = (long.where(F.col("value").isNotNull()).join(F.broadcast(small), "column_name", "left_semi")
             .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, "column_name", "left").select(
        "column_name", "null_count",
        F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("approx_distinct"))


def top_values(df: DataFrame, max_distinct: int = 100, k: int = 5, rsd: float = 0.05) -> DataFrame:
    """Five most frequent values of low-cardinality columns; up to three sample values of the others.

    One pass estimates each column's number of distinct values and picks the samples. Only columns whose estimate, less
    five standard errors, is at most ``max_distinct`` are then counted in full, so values of ids, times and amounts are
    never shuffled. The estimates, one for each column, pass through the driver.
    """
    fields = _profiled_fields(df)
    value = F.col("value")
    sketch = _long_values(df, fields).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("about"), F.min("value").alias("low"), F.max("value").alias("high"), F.min_by(value, F.xxhash64(value)).alias("other"))
    found = sketch.collect()
    near = {r.column_name for r in found if r.about * (1 - 5 * rsd) <= max_distinct}
    samples = df.sparkSession.createDataFrame([(r.column_name, x) for r in found for x in sorted({r.low, r.high, r.other})], "column_name string, value string")
    counted = [f for f in fields if f.name in near]
    if not counted:
        return samples.select("column_name", F.lit(None).cast("int").alias("rank"), "value", F.lit(None).cast("bigint").alias("frequency"))
    counts = _value_counts(df, counted)
    by_frequency = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    few = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= max_distinct).select("column_name")
    ranked = (counts.join(F.broadcast(few), "column_name", "left_semi").withColumn("rank", F.row_number().over(by_frequency)).where(F.col("rank") <= k))
    sampled = samples.join(F.broadcast(few), "column_name", "left_anti")
    return (ranked.select("column_name", F.col("rank").cast("int"), "value", "frequency")
            .unionByName(sampled.select("column_name", F.lit(None).cast("int").alias("rank"), "value", F.lit(None).cast("bigint").alias("frequency"))))


WATERMARK_HINTS = ("_datm", "_date", "upd", "modified", "changed")


def column_roles(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Key, categorical and watermark candidates from a column profile.

    The table's row count enters as a scalar subquery, so nothing is
    collected to the driver.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    temporal = [f.name for f in df.schema.fields if isinstance(f.dataType, _TEMPORAL_TYPES)]
    name = F.lower(F.col("column_name"))
    hint = F.lit(False)
    for h in WATERMARK_HINTS:
        hint = hint | name.contains(h)
    d = F.col("distinct_count")
    return profile.select(
        "column_name",
        ((n > 0) & (F.col("null_count") == 0) & (d == n)).alias("is_key"),
        ((d > 1) & (d <= 20) & (n > d * 5)).alias("is_categorical"),
        (F.col("column_name").isin(*temporal) & (d > n / 2) & hint).alias("is_watermark"))


KEY_SUFFIXES = ("_code", "_num", "_nr", "_resn", "_mvnr", "_id")


def table_inventory(tables: dict[str, DataFrame], tenant: int) -> DataFrame:
    """Row count (tenant rows when the table has a tenant), width, temporal
    columns and key candidates of each table, as one union of one-row
    aggregates."""
    parts = []
    for name, df in tables.items():
        rows = df.where(F.col("mndt_code") == tenant) if "mndt_code" in df.columns else df
        temporal = sum(isinstance(f.dataType, _TEMPORAL_TYPES) for f in df.schema.fields)
        keys = sorted(c for c in df.columns if c == "id" or c.endswith(KEY_SUFFIXES))
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
            F.lit(temporal).alias("temporal_columns"), F.lit(", ".join(keys)).alias("key_candidates")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_spec_check(tables: dict[str, DataFrame], specs) -> DataFrame:
    """Missing key or watermark columns and duplicated keys per table spec.

    NULL key parts group together, and exact repeats count as duplicates.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]
        wanted = list(spec.keys) + ([spec.watermark] if spec.watermark else [])
        missing = ", ".join(sorted(c for c in wanted if c not in df.columns))
        present = [k for k in spec.keys if k in df.columns]
        if present:
            dup = (df.groupBy(*present).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .agg(F.count(F.lit(1)).alias("duplicate_keys"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows")))
        else:
            dup = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_keys"),
                                                  F.lit(0).cast("bigint").alias("duplicate_rows"))
        parts.append(dup.select(F.lit(spec.name).alias("table_name"), F.lit(missing).alias("missing_columns"),
                                "duplicate_keys", "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
