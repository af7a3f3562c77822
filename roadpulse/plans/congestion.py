"""Cleaning, fusion and congestion report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import audits, fusion, reports
from roadpulse.operators.clean import (
    clean_camera, clean_segment_flow, clean_sensor, clean_weather, radius_box, segments_in_box,
)
from roadpulse.plans.common import load, stage
from roadpulse.plans.feeds import (
    camera_file_rows, camera_payload_readings, current_events, segment_rows, sensor_readings, weather_readings,
)
from roadpulse.sources.camera import load_camera_files


def camera_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the processed camera table: cleaned, gap-filled, scored readings."""
    return stage(spark, data_dir, "camera_clean", lambda: clean_camera(camera_file_rows(spark, data_dir)))


def sensor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the processed sensor table."""
    return stage(spark, data_dir, "sensor_clean", lambda: clean_sensor(sensor_readings(spark, data_dir)))


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the processed weather table."""
    return stage(spark, data_dir, "weather_clean", lambda: clean_weather(weather_readings(spark, data_dir)))


def segment_flow_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the processed segment-flow table."""
    return stage(spark, data_dir, "segment_flow_clean",
                 lambda: clean_segment_flow(segment_rows(spark, data_dir).drop("has_segment_id")))


def segments_in_area(spark: SparkSession, data_dir: str, lat_min: float | None = None,
                     lon_min: float | None = None, lat_max: float | None = None,
                     lon_max: float | None = None, lat: float | None = None,
                     lon: float | None = None, radius_m: float = 5000.0) -> DataFrame:
    """Segment rows inside a box, or within ``radius_m`` of a point.

    Without a box or point, the point is the centre of the road network
    (mean node position) and the radius 5 km.
    """
    cols = ["response_id", "position", "segment_id", "timestamp", "start_lat", "start_lon",
            "end_lat", "end_lon", "current_speed_kmh"]
    segs = segment_rows(spark, data_dir).select(*cols)
    if lat_min is None and lat is None:
        centre = load(spark, data_dir, "road_nodes").agg(
            F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")).first()
        lat, lon = centre["lat"], centre["lon"]
    if lat_min is None:
        lat_min, lon_min, lat_max, lon_max = radius_box(lat, lon, radius_m)
    return segments_in_box(segs, lat_min, lon_min, lat_max, lon_max)


def segment_delay_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Worst ``k`` road segments by total delay per day."""
    return reports.segment_delay_ranking(segment_rows(spark, data_dir), k)


def segment_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel on each road segment by hour of day, from the cleaned segment-flow table."""
    return reports.segment_hour_profile(segment_flow_clean(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and devices per congestion level of the cleaned camera and sensor tables."""
    return audits.dataset_profile(camera_clean(spark, data_dir), sensor_clean(spark, data_dir))


def camera_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide camera rollup per minute."""
    return fusion.camera_minutes(camera_clean(spark, data_dir))


def sensor_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-wide sensor rollup per minute."""
    return fusion.sensor_minutes(sensor_clean(spark, data_dir))


def pushed_network_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fused per-minute table with the readings that cameras push in place of the landed files."""
    pushed = load_camera_files(camera_payload_readings(spark, data_dir).withColumnRenamed("payload_id", "seq"))
    return stage(spark, data_dir, "pushed_network_congestion", lambda: _build_network(spark, data_dir, clean_camera(pushed)))


def _build_network(spark: SparkSession, data_dir: str, cameras: DataFrame | None = None) -> DataFrame:
    return fusion.fuse_congestion(
        fusion.camera_minutes(cameras or camera_clean(spark, data_dir)),
        fusion.sensor_minutes(sensor_clean(spark, data_dir)),
        fusion.weather_minutes(weather_clean(spark, data_dir)),
        fusion.gps_minutes(segment_flow_clean(spark, data_dir)))


def network_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fused per-minute network table as a stage (cleaners run first)."""
    return stage(spark, data_dir, "network_congestion", lambda: _build_network(spark, data_dir))


def network_congestion_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four cleaners, overwrite the fused congestion table and audit its nulls."""
    fused = network_congestion(spark, data_dir)
    stage(spark, data_dir, "network_congestion_null_audit",
          lambda: audits.null_audit({"network_congestion": fused}))
    return fused


def _build_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = load(spark, data_dir, "device_registry")
    cams = fusion.devices_to_nodes(camera_clean(spark, data_dir), reg, "camera_id")
    sens = fusion.devices_to_nodes(sensor_clean(spark, data_dir), reg, "sensor_id")
    fused = fusion.fuse_congestion(
        fusion.camera_minutes(cams, ["node_id"]), fusion.sensor_minutes(sens, ["node_id"]),
        fusion.weather_minutes(weather_clean(spark, data_dir)),
        fusion.gps_minutes(segment_flow_clean(spark, data_dir)), keys=["node_id"])
    return fused.withColumn("date", F.to_date("minute"))


NODE_COLUMNS = ["node_id"] + fusion.FUSED_COLUMNS


def node_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fused table per road node and minute, stored partitioned by date."""
    df = stage(spark, data_dir, "node_congestion", lambda: _build_nodes(spark, data_dir),
               partition_by=["date"])
    return df.select(*NODE_COLUMNS)


def node_congestion_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the per-node fused table (partitioned by date) and return it."""
    return node_congestion(spark, data_dir)


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical congestion by weekday and hour."""
    return reports.peak_hour_profile(network_congestion(spark, data_dir))


def weather_congestion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion and speeds across weather categories."""
    return reports.weather_congestion_profile(network_congestion(spark, data_dir))


def incident_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cameras with the most incidents."""
    return reports.incident_hotspots(camera_clean(spark, data_dir),
                                     load(spark, data_dir, "device_registry"), k)


def event_congestion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion uplift around planned events while they run."""
    return reports.event_congestion_impact(current_events(spark, data_dir),
                                           load(spark, data_dir, "road_nodes"),
                                           node_congestion(spark, data_dir))


def sensor_speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per sensor and day."""
    return reports.speed_quantiles_approx(sensor_clean(spark, data_dir))
