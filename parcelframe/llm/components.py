"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.corpus import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``doc_id, component_id``.

    ``links`` has the columns ``a`` and ``b``. Each step hangs all neighbours of a node below the
    smallest of them, first the larger ones, then the smaller ones; the paths shorten until every
    node points at its root. Only minima are gathered per node, so a node may have any number of
    links. Ids without a link to another id are not returned.
    """
    links = stored(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select("b", "low").union(lowest)).toDF("a", "b").distinct()
        links = stored(spark, small, "links")
