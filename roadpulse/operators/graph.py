"""Road graph: edges, adjacency and components.

Components are found in rounds of joins. Each round's state is materialised
with ``cut_lineage`` so the plan stays small, and rounds stop as soon as
nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import haversine_km
from roadpulse.session import cut_lineage


def road_graph_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """One undirected edge per node pair joined by at least one listed link."""
    ids = nodes.select("node_id")
    l = (links.join(ids.withColumnRenamed("node_id", "src_node"), "src_node", "left_semi")
         .join(ids.withColumnRenamed("node_id", "dst_node"), "dst_node", "left_semi")
         .where(F.col("src_node") != F.col("dst_node")))
    pairs = l.groupBy(F.least("src_node", "dst_node").alias("node_a"),
                      F.greatest("src_node", "dst_node").alias("node_b")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("speed_kph").alias("speed_kph"))
    pos = nodes.select("node_id", "latitude", "longitude")
    a = pos.select(F.col("node_id").alias("node_a"), F.col("latitude").alias("lat_a"),
                   F.col("longitude").alias("lon_a"))
    b = pos.select(F.col("node_id").alias("node_b"), F.col("latitude").alias("lat_b"),
                   F.col("longitude").alias("lon_b"))
    e = pairs.join(a, "node_a").join(b, "node_b")
    return e.select("node_a", "node_b", "listings",
                    haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias("length_km"),
                    "speed_kph", "lat_a", "lon_a", "lat_b", "lon_b")


def directed(edges: DataFrame, *value_cols: str) -> DataFrame:
    """Both directions of every undirected edge as (src, dst, values...)."""
    fwd = edges.select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"), *value_cols)
    bwd = edges.select(F.col("node_b").alias("src"), F.col("node_a").alias("dst"), *value_cols)
    return fwd.unionByName(bwd)


def normalised_adjacency(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Row-normalised adjacency with self loops: weight = entry / row sum."""
    entries = directed(edges.select("node_a", "node_b")).withColumn("w", F.lit(1.0))
    loops = nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"), F.lit(1.0).alias("w"))
    summed = entries.unionByName(loops).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    rows = summed.groupBy("src").agg(F.sum("w").alias("_row"))
    out = summed.join(rows, "src")
    return out.select("src", "dst", (F.col("w") / F.when(F.col("_row") == 0, 1.0).otherwise(F.col("_row"))).alias("weight"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation with pointer jumping."""
    adj = directed(edges.select("node_a", "node_b")).cache()
    labels = cut_lineage(nodes.select("node_id", F.col("node_id").alias("label")), "components")
    while True:
        nb = (adj.join(labels.withColumnRenamed("node_id", "dst"), "dst")
              .groupBy(F.col("src").alias("node_id")).agg(F.min("label").alias("_nb")))
        step = labels.join(nb, "node_id", "left").select(
            "node_id", F.least("label", F.coalesce("_nb", "label")).alias("label"))
        jump = step.select(F.col("node_id").alias("label"), F.col("label").alias("_jump"))
        step = step.join(jump, "label", "left").select(
            "node_id", F.least("label", F.coalesce("_jump", "label")).alias("label"))
        step = cut_lineage(step, "components")
        changed = (step.join(labels.withColumnRenamed("label", "_old"), "node_id")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = step
        if changed == 0:
            break
    adj.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node_id", F.col("label").alias("component_id"), "component_size")
