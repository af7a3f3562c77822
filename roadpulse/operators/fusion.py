"""Per-minute rollups of the cleaned feeds and their fusion into a congestion table.

Every rollup takes ``keys``: empty for one network-wide row per minute, or
``["node_id"]`` for one row per road node and minute. Rollups are
aggregations (map-side partial sums, then one shuffle by minute); the fused
table joins the camera and sensor rollups in full and the weather and
segment-flow context on the minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import round_even, round_minute, row_mean
from roadpulse.operators.series import fill_forward_backward

FUSED_COLUMNS = [
    "minute", "total_vehicles", "avg_speed_camera", "congestion_camera", "incident_count",
    "active_tracks", "flow_rate_veh_hr", "sensor_flow_veh_hr", "avg_speed_sensor",
    "avg_occupancy", "congestion_sensor", "weather_severity", "weather_category", "temperature",
    "rainfall", "wind_speed", "avg_speed_gps", "humidity", "congestion_index", "congestion_level",
]


def camera_minutes(camera: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sums of vehicles, incidents, tracks and flow and mean speed and index per minute."""
    keys = keys or []
    incidents = F.coalesce(F.col("incident_count"),
                           F.when(F.col("incident_flag"), F.lit(1)).otherwise(F.lit(0)))
    return (camera.withColumn("minute", round_minute(F.col("timestamp")))
            .groupBy(*keys, "minute").agg(
                F.coalesce(F.sum("total_vehicles"), F.lit(0)).cast("long").alias("total_vehicles"),
                F.coalesce(F.sum(incidents), F.lit(0)).cast("long").alias("incident_count"),
                F.coalesce(F.sum("active_tracks"), F.lit(0)).cast("long").alias("active_tracks"),
                F.coalesce(F.sum("flow_rate_veh_hr"), F.lit(0.0)).alias("flow_rate_veh_hr"),
                F.avg("avg_speed_kmh").alias("avg_speed_camera"),
                F.avg("congestion_index").alias("congestion_camera"),
            ))


def sensor_minutes(sensor: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Summed flow and mean speed, occupancy and index per minute."""
    keys = keys or []
    return (sensor.withColumn("minute", round_minute(F.col("timestamp")))
            .groupBy(*keys, "minute").agg(
                F.coalesce(F.sum("flow_veh_per_hr"), F.lit(0.0)).cast("double").alias("sensor_flow_veh_hr"),
                F.avg("speed_kmh").alias("avg_speed_sensor"),
                F.avg("occupancy_pct").alias("avg_occupancy"),
                F.avg("congestion_index").alias("congestion_sensor"),
            ))


def weather_minutes(weather: DataFrame) -> DataFrame:
    """The first weather row of each minute by (timestamp, zone)."""
    row = F.struct(
        F.col("weather_severity"), F.col("weather_category"),
        F.col("temperature_c").alias("temperature"), F.col("precipitation_mm").alias("rainfall"),
        F.col("wind_speed_kmh").alias("wind_speed"))
    agg = (weather.withColumn("minute", round_minute(F.col("timestamp")))
           .groupBy("minute").agg(F.min_by(row, F.struct("timestamp", "zone_id")).alias("w")))
    return agg.select("minute", "w.*")


def gps_minutes(segments: DataFrame) -> DataFrame:
    """Mean segment speed per minute."""
    return (segments.withColumn("minute", round_minute(F.col("timestamp")))
            .groupBy("minute").agg(F.avg("current_speed_kmh").alias("_gps")))


def tertile_levels(df: DataFrame, index_col: str = "congestion_index") -> DataFrame:
    """Label the index low/medium/high at its exact 0.33 and 0.66 quantiles.

    ``percentile`` is exact with linear interpolation; its one-row result is
    broadcast. Bins are [0,q33], (q33,q66], (q66,1.01]; the first match wins.
    """
    q = df.agg(F.percentile(F.col(index_col), F.array(F.lit(0.33), F.lit(0.66))).alias("_q"))
    x = F.col(index_col)
    q33, q66 = F.col("_q")[0], F.col("_q")[1]
    level = (F.when((x >= 0) & (x <= q33), "low")
             .when((x > q33) & (x <= q66), "medium")
             .when((x > q66) & (x <= 1.01), "high"))
    return df.crossJoin(F.broadcast(q)).withColumn("congestion_level", level).drop("_q")


def fuse_congestion(cam_min: DataFrame, sen_min: DataFrame, wx_min: DataFrame,
                    gps_min: DataFrame | None, keys: list[str] | None = None) -> DataFrame:
    """The fused per-minute table (per ``keys`` and minute) with index and tertile level."""
    keys = keys or []
    df = cam_min.join(sen_min, [*keys, "minute"], "full")
    df = df.join(wx_min, "minute", "left")
    if gps_min is not None:
        df = df.join(gps_min, "minute", "left")
        df = df.withColumn("avg_speed_gps", F.coalesce(F.col("_gps"), F.col("avg_speed_camera"))).drop("_gps")
    else:
        df = df.withColumn("avg_speed_gps", F.col("avg_speed_camera"))
    wx = ["temperature", "rainfall", "wind_speed", "weather_severity"]
    df = fill_forward_backward(df, keys, ["minute"], wx)
    df = df.withColumns({
        "temperature": F.coalesce(F.col("temperature"), F.lit(30.0)),
        "rainfall": F.coalesce(F.col("rainfall"), F.lit(0.0)),
        "wind_speed": F.coalesce(F.col("wind_speed"), F.lit(0.0)),
        "weather_severity": F.coalesce(F.col("weather_severity"), F.lit(0.0)),
        "humidity": F.lit(70.0),
    })
    df = df.withColumn("weather_category", F.coalesce(
        F.col("weather_category"),
        F.when(F.col("rainfall") > 5, "rainy").when(F.col("rainfall") > 0, "drizzle")
        .when(F.col("temperature") > 36, "hot_clear").otherwise("clear")))
    df = df.withColumn("congestion_index",
                       round_even(row_mean(F.col("congestion_camera"), F.col("congestion_sensor")), 4))
    df = tertile_levels(df)
    return df.select(*keys, *FUSED_COLUMNS)


def devices_to_nodes(readings: DataFrame, registry: DataFrame, id_col: str) -> DataFrame:
    """Attach the registry node of each device; unregistered or node-less devices drop out."""
    reg = registry.where(F.col("node_id").isNotNull()).select(
        F.col("device_id").alias(id_col), "node_id")
    return readings.join(reg, id_col, "inner")
