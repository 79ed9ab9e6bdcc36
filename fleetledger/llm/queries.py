"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame
over whole tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import bpe, language, pages, urls
from fleetledger.llm.filter_audit import audit_filters, document_failures
from fleetledger.llm.inner_products import highest_products
from fleetledger.llm.mixing import mix_sources
from fleetledger.llm.shingle_join import near_duplicates
from fleetledger.llm.tables import read_table, tokenizer_file
from fleetledger.llm.vector_graph import near_duplicate_vectors


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 75 % similarity of their 5-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    vocabulary = spark.sparkContext.broadcast(bpe.read_vocabulary(spark, path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.values.to_numpy().astype("<u4") for x in batch.column("ids")]
            texts = [sha256(x.encode()) for x in bpe.decode_texts(batch.column("ids"), vocabulary.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array([sha256(x.tobytes()) for x in ids], pa.string()),
                                              pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (bpe.encode(read_table(spark, data_dir, "documents"), path, keep=["doc_id"])
            .mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, from a model that saw four fifths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", language.held_out())
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract(read_table(spark, data_dir, "pages"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules for hosts and paths and then by its words."""
    return urls.judge(read_table(spark, data_dir, "pages"), HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between all embeddings of a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, by language."""
    return audit_filters(document_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings of highest inner product with every hundredth one."""
    return highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


#: Decisions about hosts, with their subdomains, and paths that begin so.
HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
