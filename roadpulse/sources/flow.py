"""Segment-flow service responses: one typed row per road-segment result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.columns import round_even
from roadpulse.sources.parsing import is_json_object, num

_S = T.StringType()
POINT = T.StructType([T.StructField("lat", _S), T.StructField("lng", _S)])
LINK = T.StructType([T.StructField("length", _S), T.StructField("points", T.ArrayType(POINT))])
RESULT = T.StructType([
    T.StructField("location", T.StructType([
        T.StructField("id", _S),
        T.StructField("description", _S),
        T.StructField("shape", T.StructType([T.StructField("links", T.ArrayType(LINK))])),
    ])),
    T.StructField("currentFlow", T.StructType([
        T.StructField("speed", _S), T.StructField("freeFlow", _S),
        T.StructField("jamFactor", _S), T.StructField("confidence", _S),
        T.StructField("traversability", _S),
    ])),
])
BODY_SCHEMA = T.StructType([
    T.StructField("sourceUpdated", _S),
    T.StructField("results", T.ArrayType(RESULT)),
])

SEGMENT_COLUMNS = [
    "response_id", "position", "segment_id", "timestamp", "start_lat", "start_lon", "end_lat",
    "end_lon", "length_m", "current_speed_kmh", "free_flow_speed_kmh", "jam_factor",
    "travel_time_sec", "confidence", "speed_ratio", "delay_sec",
]


def _first_link(item):
    return F.get(item["location"]["shape"]["links"], 0)


def parse_flow_responses(responses: DataFrame, time_col: str = "fetched_at",
                         keep_id_source: bool = False) -> tuple[DataFrame, DataFrame]:
    """Explode each response's results into typed segment rows.

    Only an item's first link is used; items without a link or with fewer than
    two points on it are skipped and ``position`` numbers the kept items from 0.
    Missing values default as the service documents: length 200 m, speed 0,
    free-flow = speed (50 when speed is 0), jam 0, confidence 1. Travel time uses
    the raw speeds; ratio and delay use the rounded stored speeds.

    Returns ``(segments, unparsable)``; ``unparsable`` lists response ids whose
    body is not a JSON object.
    """
    r = responses.select(
        "response_id", F.col(time_col).alias("timestamp"),
        is_json_object(F.col("body")).alias("_ok"),
        F.from_json("body", BODY_SCHEMA).alias("b"),
    )
    unparsable = r.where(~F.col("_ok")).select("response_id", F.lit("invalid_json").alias("reason"))
    kept = F.filter(F.col("b.results"), lambda it: F.size(_first_link(it)["points"]) >= 2)
    seg = r.where(F.col("_ok")).select("response_id", "timestamp", F.posexplode(kept).alias("position", "it"))
    it = F.col("it")
    link = _first_link(it)
    pts = link["points"]
    cur = F.coalesce(num(it["currentFlow"]["speed"]), F.lit(0.0))
    ff_raw = num(it["currentFlow"]["freeFlow"])
    ff = F.coalesce(ff_raw, F.when(cur != 0, cur).otherwise(F.lit(50.0)))
    length = F.coalesce(num(link["length"]), F.lit(200.0))
    seg = seg.select(
        "response_id", F.col("position").cast("int").alias("position"),
        F.coalesce(it["location"]["id"], F.concat(F.lit("seg_"), F.col("position").cast("string"))).alias("segment_id"),
        "timestamp",
        num(F.get(pts, 0)["lat"]).alias("start_lat"),
        num(F.get(pts, 0)["lng"]).alias("start_lon"),
        num(F.element_at(pts, -1)["lat"]).alias("end_lat"),
        num(F.element_at(pts, -1)["lng"]).alias("end_lon"),
        length.alias("length_m"),
        cur.alias("_cur"), ff.alias("_ff"),
        F.coalesce(num(it["currentFlow"]["jamFactor"]), F.lit(0.0)).alias("_jam"),
        F.coalesce(num(it["currentFlow"]["confidence"]), F.lit(1.0)).alias("confidence"),
        F.when(it["location"]["id"].isNotNull(), True).otherwise(False).alias("has_segment_id"),
    )
    travel = F.when((F.col("_ff") > 0) & (F.col("_cur") > 0),
                    F.col("length_m") / 1000.0 / F.col("_cur") * 3600.0).otherwise(F.lit(9999.0))
    seg = seg.select(
        "*",
        round_even(F.col("_cur"), 1).alias("current_speed_kmh"),
        round_even(F.col("_ff"), 1).alias("free_flow_speed_kmh"),
        round_even(F.col("_jam"), 2).alias("jam_factor"),
        round_even(travel, 1).alias("travel_time_sec"),
    )
    ffc, curc = F.col("free_flow_speed_kmh"), F.col("current_speed_kmh")
    ratio = F.when(ffc <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), curc / ffc))
    ff_time = F.col("length_m") / 1000.0 / ffc * 3600.0
    delay = F.when(ffc <= 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("travel_time_sec") - ff_time))
    seg = seg.withColumn("speed_ratio", round_even(ratio, 3)).withColumn("delay_sec", round_even(delay, 1))
    cols = SEGMENT_COLUMNS + (["has_segment_id"] if keep_id_source else [])
    return seg.select(*cols), unparsable
