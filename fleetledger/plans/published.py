"""Access to published tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import store


class PublishedTables:
    """Table access over a folder of published versions (same interface as Tables)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getitem__(self, name: str) -> DataFrame:
        df = store.read_published(self.spark, self.root, name)
        if df is None:
            raise KeyError(name)
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __contains__(self, name: str) -> bool:
        return store.is_published(self.spark, self.root, name)

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """Of a table that takes changes by key, the key ranges in which ``rows`` have keys."""
        return store.read_near(self.spark, self.root, name, rows)
