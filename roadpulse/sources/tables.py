"""Access to the raw Parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import ensure_utc

RAW_TABLES = [
    "road_nodes",
    "road_links",
    "device_registry",
    "detections",
    "camera_readings",
    "camera_payloads",
    "sensor_messages",
    "flow_responses",
    "weather_responses",
    "planned_events",
    "route_requests",
]


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``<data_dir>/<name>.parquet``, with timestamps in UTC."""
    ensure_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_schema(spark: SparkSession, data_dir: str, name: str):
    return raw(spark, data_dir, name).schema
