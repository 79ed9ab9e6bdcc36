"""Reading input tables and storing intermediate ones on the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetledger.session import scratch_dir


#: Removes the shuffle files of an execution when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that read its
    shuffle files, never the stages before the stored table. Nobody needs
    the shuffle files of the write any more, so they are removed.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
