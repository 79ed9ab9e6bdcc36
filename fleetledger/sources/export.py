"""Flat-file export of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_for_export(df: DataFrame) -> DataFrame:
    """Make a report flat: arrays joined with ``, ``, maps and structs as
    JSON text, NaN and infinity as NULL, timestamps as zone-free UTC text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, T.ArrayType):
            c = F.array_join(F.transform(c, lambda x: x.cast("string")), ", ")
        elif isinstance(t, (T.MapType, T.StructType)):
            c = F.to_json(c)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        elif isinstance(t, T.TimestampType):
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
        elif isinstance(t, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_report(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row."""
    flatten_for_export(df).write.mode("overwrite").option("header", True).csv(path)
