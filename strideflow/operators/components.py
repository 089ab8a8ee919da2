"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import work_dir


def _to_least(links: DataFrame) -> DataFrame:
    """Large-star step: each node's larger neighbours go to the least node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Small-star step: a node and its smaller neighbours go to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _unsettled(links: DataFrame) -> bool:
    """Whether some node has several links down, or leads to a node that leads on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(
        links.select("b", F.lit(0)).distinct())
    return not ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("ends")).where(
        "down > 1 or (down = 1 and ends > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has two columns of one orderable type; nulls and links of a node
    to itself are ignored. Output: node, component. Both star steps keep the
    components and shorten paths by about half, so that even a long chain takes
    few rounds; no node's neighbours are ever gathered in one place. Each round
    is written to the shared work folder.
    """
    spark = links.sparkSession
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    while True:
        path = work_dir(spark, "components")
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        if not _unsettled(pairs):
            break
        pairs = _to_smallest(_to_least(pairs))
    return pairs.union(pairs.select("b", "b").distinct()).toDF("node", "component")
