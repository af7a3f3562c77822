"""Cleaning and scoring of the four reading feeds.

Each cleaner dedupes first, then clips and fills gaps **per device** (never
across devices), then scores against whole-input maxima. The maxima come from
a one-row aggregate broadcast to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import (
    clip, hour_utc, level_index, level_weather, peak_flag, round_even, weekday_utc,
)
from roadpulse.operators.series import interpolate_linear, whole_table_max

CAMERA_CLEAN_COLUMNS = [
    "camera_id", "timestamp", "seq", "cars", "motorcycles", "buses", "trucks", "total_vehicles",
    "avg_speed_kmh", "active_tracks", "flow_rate_veh_hr", "incident_flag", "incident_count",
    "heavy_ratio", "congestion_index", "congestion_level", "hour", "day_of_week", "is_peak",
]


def _calendar(df: DataFrame, with_weekday: bool = True, with_peak: bool = True) -> DataFrame:
    out = df.withColumn("hour", hour_utc(F.col("timestamp")))
    if with_weekday:
        out = out.withColumn("day_of_week", weekday_utc(F.col("timestamp")))
    if with_peak:
        out = out.withColumn("is_peak", peak_flag(F.col("hour")))
    return out


def _first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the row with the smallest ``order`` per ``keys`` (a partial aggregate, not a sort)."""
    rest = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def clean_camera(files: DataFrame) -> DataFrame:
    """Clean landed camera readings (one row per camera and time) and score them."""
    df = files
    counts = {c: clip(F.col(c), 0) for c in ("cars", "motorcycles", "buses", "trucks")}
    df = df.withColumns(counts)
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in ("cars", "motorcycles", "buses", "trucks"))
    df = df.withColumn("total_vehicles", total.cast("long"))
    df = df.withColumn("flow_rate_veh_hr", clip(F.col("flow_rate_veh_hr"), 0))
    df = interpolate_linear(df, ["camera_id"], ["timestamp", "seq"], ["avg_speed_kmh", "flow_rate_veh_hr"])
    df = df.withColumns({
        "avg_speed_kmh": clip(F.col("avg_speed_kmh"), 5, 80),
        "flow_rate_veh_hr": F.coalesce(F.col("flow_rate_veh_hr"), F.lit(0.0)),
        "active_tracks": F.coalesce(clip(F.col("active_tracks"), 0), F.col("total_vehicles")).cast("long"),
        "heavy_ratio": F.when(F.col("total_vehicles") == 0, F.lit(0.0)).otherwise(
            (F.coalesce(F.col("buses"), F.lit(0)) + F.coalesce(F.col("trucks"), F.lit(0)))
            / F.col("total_vehicles")),
    })
    df = whole_table_max(df, {"_s": F.max("avg_speed_kmh"), "_v": F.max("total_vehicles")})
    speed_term = F.when(F.col("_s") > 0, 1 - F.col("avg_speed_kmh") / F.col("_s")).otherwise(
        F.when(F.col("avg_speed_kmh").isNotNull(), F.lit(0.0)))
    volume_term = F.when(F.col("_v") > 0, F.col("total_vehicles") / F.col("_v")).otherwise(F.lit(0.0))
    computed = round_even(0.6 * speed_term + 0.4 * volume_term, 4)
    df = df.withColumn("congestion_index", F.coalesce(F.col("congestion_index"), computed))
    df = df.withColumn("congestion_level", level_index(F.col("congestion_index")))
    df = _calendar(df)
    return df.select(*CAMERA_CLEAN_COLUMNS)


SENSOR_CLEAN_COLUMNS = [
    "sensor_id", "timestamp", "msg_id", "speed_kmh", "occupancy_pct", "flow_veh_per_hr",
    "headway_sec", "quality_flag", "congestion_index", "congestion_level", "hour",
    "day_of_week", "is_peak",
]


def clean_sensor(readings: DataFrame) -> DataFrame:
    """Dedupe, clip and gap-fill sensor readings per sensor, then score them."""
    df = readings.select("sensor_id", "timestamp", "msg_id", "speed_kmh", "occupancy_pct",
                         F.col("flow_veh_per_hr").cast("double").alias("flow_veh_per_hr"),
                         "headway_sec", "quality_flag")
    df = _first_per_key(df, ["sensor_id", "timestamp"], ["msg_id"])
    df = df.withColumns({
        "speed_kmh": clip(F.col("speed_kmh"), 0, 120),
        "occupancy_pct": clip(F.col("occupancy_pct"), 0, 100),
        "flow_veh_per_hr": clip(F.col("flow_veh_per_hr"), 0),
        "headway_sec": clip(F.col("headway_sec"), 0),
    })
    df = interpolate_linear(df, ["sensor_id"], ["timestamp", "msg_id"],
                            ["speed_kmh", "occupancy_pct", "flow_veh_per_hr", "headway_sec"])
    df = whole_table_max(df, {"_s": F.max("speed_kmh")})
    speed_term = F.when(F.col("_s") > 0, 0.5 * (1 - F.col("speed_kmh") / F.col("_s"))).otherwise(
        F.when(F.col("speed_kmh").isNotNull(), F.lit(0.0)))
    df = df.withColumn("congestion_index",
                       round_even(0.5 * F.col("occupancy_pct") / 100.0 + speed_term, 4))
    df = df.withColumn("congestion_level", level_index(F.col("congestion_index")))
    df = _calendar(df)
    return df.select(*SENSOR_CLEAN_COLUMNS)


WEATHER_CLEAN_COLUMNS = [
    "zone_id", "timestamp", "response_id", "temperature_c", "precipitation_mm", "visibility_km",
    "wind_speed_kmh", "weather_code", "weather_desc", "traffic_impact", "weather_severity",
    "weather_category", "hour",
]


def clean_weather(readings: DataFrame) -> DataFrame:
    """Dedupe and gap-fill weather readings per zone and score a severity."""
    df = readings.select("zone_id", "timestamp", "response_id", "temperature_c", "precipitation_mm",
                         "visibility_km", "wind_speed_kmh", "weather_code", "weather_desc",
                         "traffic_impact")
    df = _first_per_key(df, ["zone_id", "timestamp"], ["response_id"])
    df = interpolate_linear(df, ["zone_id"], ["timestamp", "response_id"],
                            ["temperature_c", "precipitation_mm", "visibility_km", "wind_speed_kmh",
                             "weather_code", "traffic_impact"])
    df = whole_table_max(df, {
        "_mr": F.greatest(F.lit(1.0), F.max("precipitation_mm")),
        "_mv": F.greatest(F.lit(1.0), F.max("visibility_km")),
        "_mw": F.greatest(F.lit(1.0), F.max("wind_speed_kmh")),
    })
    sev = (0.5 * F.col("precipitation_mm") / F.col("_mr")
           + 0.3 * (1 - F.col("visibility_km") / F.col("_mv"))
           + 0.2 * F.col("wind_speed_kmh") / F.col("_mw"))
    df = df.withColumn("weather_severity", round_even(clip(sev, 0.0, 1.0), 4))
    df = df.withColumn("weather_category", level_weather(F.col("weather_severity")))
    df = _calendar(df, with_weekday=False, with_peak=False)
    return df.select(*WEATHER_CLEAN_COLUMNS)


FLOW_CLEAN_COLUMNS = [
    "response_id", "position", "segment_id", "timestamp", "current_speed_kmh",
    "free_flow_speed_kmh", "jam_factor", "travel_time_sec", "speed_ratio", "delay_sec",
    "travel_time_index", "hour", "is_peak",
]
FLOW_NUMERIC = ["start_lat", "start_lon", "end_lat", "end_lon", "length_m", "current_speed_kmh",
                "free_flow_speed_kmh", "jam_factor", "travel_time_sec", "confidence",
                "speed_ratio", "delay_sec"]


def distinct_segment_rows(segments: DataFrame) -> DataFrame:
    """Rows equal in every column but (response_id, position) count once, the first kept."""
    data_cols = [c for c in segments.columns if c not in ("response_id", "position")]
    agg = segments.groupBy(*data_cols).agg(
        F.min(F.struct("response_id", "position")).alias("_k"))
    return agg.select(F.col("_k.response_id").alias("response_id"),
                      F.col("_k.position").alias("position"), *data_cols)


def clean_segment_flow(segments: DataFrame) -> DataFrame:
    """Dedupe, clip and gap-fill segment rows, then index travel time against night speeds."""
    df = distinct_segment_rows(segments)
    df = df.withColumn("current_speed_kmh", clip(F.col("current_speed_kmh"), 0, 120))
    df = interpolate_linear(df, ["segment_id"], ["timestamp", "response_id", "position"],
                            [c for c in FLOW_NUMERIC if c in FLOW_CLEAN_COLUMNS])
    hour = F.hour("timestamp")
    night = (hour >= 22) | (hour <= 5)
    df = whole_table_max(df, {"_ref": F.avg(F.when(night, F.col("current_speed_kmh")))})
    ref = F.when(F.col("_ref").isNull() | (F.col("_ref") == 0), F.lit(45.0)).otherwise(F.col("_ref"))
    speed = F.col("current_speed_kmh")
    tti = F.when(speed.isNull() | (speed == 0), F.lit(3.0)).otherwise(
        F.least(F.lit(5.0), round_even(ref / speed, 3)))
    df = df.withColumn("travel_time_index", tti)
    df = _calendar(df, with_weekday=False)
    return df.select(*FLOW_CLEAN_COLUMNS)


def segments_in_box(segments: DataFrame, lat_min: float, lon_min: float,
                    lat_max: float, lon_max: float) -> DataFrame:
    """Segment rows with their start or end point inside the box (bounds included)."""
    def inside(lat, lon):
        return F.col(lat).between(lat_min, lat_max) & F.col(lon).between(lon_min, lon_max)
    return segments.where(inside("start_lat", "start_lon") | inside("end_lat", "end_lon"))


def radius_box(lat: float, lon: float, radius_m: float) -> tuple[float, float, float, float]:
    """A centre and radius as a box of ± radius_m / 111000 degrees on both axes."""
    d = radius_m / 111000.0
    return lat - d, lon - d, lat + d, lon + d
