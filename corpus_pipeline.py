"""From a folder of documents to token ids: a training corpus in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes every stage's result to the shared checkpoint folder and hands the
stored table to the next, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import bpe, language
from fleetledger.llm.mixing import mix_sources
from fleetledger.llm.shingle_join import near_duplicates
from fleetledger.llm.tables import read_table, stored, tokenizer_file


#: A prediction that saves this share of phrases over the next language is clear enough to correct a label.
CLEAR = 0.3


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing language labels, correct those that clearly err, and drop the documents without a single letter."""
    found = language.identify(docs, language.fit(docs), language_column="_found", score_column="_score")
    found = found.where(F.col("_found") != language.UNKNOWN).withColumn(
        "lang", F.when(F.col("_score") >= CLEAR, F.col("_found")).otherwise(F.coalesce("lang", "_found")))
    return found.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group of similar ones."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document appears as often as the mix takes it, to the nearest whole number."""
    mix = mix_sources(docs).where("taken > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return (docs.join(mix.where("_times > 0"), "doc_id")
            .withColumn("_time", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
