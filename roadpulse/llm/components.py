"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each linked node: ``(node, component)``.

    ``links`` has two columns, ``a`` and ``b``, of one comparable type. Each
    round points every node's neighbours at the smallest node around it
    (alternating large-star and small-star steps), so chains halve and the
    rounds grow with the logarithm of the longest one. Nodes without a link, and
    links to null or to the node itself, have no row.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges, "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        small = cut_lineage(small, "links")
        settled = small.exceptAll(edges).isEmpty()
        edges = small
        if settled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
