"""Connected components of a link table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link to another.

    ``links`` holds undirected pairs ``a``, ``b`` of long ids, in any order
    and repeated or not; rows with a null end count for nothing. Each round
    moves the larger neighbours of every id to the smallest id around it,
    then does the same with the smaller ones, so long chains shrink fast and
    the number of links never grows. Grouping combines before it shuffles,
    so an id with very many links is no hot task. Returns ``id`` and
    ``component_id``; ids without links are absent.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    summary = (F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("mark"))
    seen, state = None, links.agg(*summary).first()
    while state != seen:
        lowest = (links.groupBy(F.col("b").alias("id")).agg(F.min("b").alias("low"))
                  .union(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")))
                  .groupBy("id").agg(F.min("low").alias("low")))
        links = (links.join(lowest, F.col("b") == F.col("id")).select("a", F.col("low").alias("b"))
                 .distinct())
        lowest = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        links = stored(links.join(lowest, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest.select("id", "low")).where("a <> b").distinct(), "links")
        seen, state = state, links.agg(*summary).first()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
