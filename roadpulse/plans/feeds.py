"""Ingest jobs: raw feed tables to typed readings, plus feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import audits
from roadpulse.plans.common import load, stage, table_dir
from roadpulse.sources.camera import load_camera_files, parse_camera_payloads
from roadpulse.sources.events import merge_calendar_loads
from roadpulse.sources.flow import parse_flow_responses
from roadpulse.sources.sensor import parse_sensor_messages
from roadpulse.sources.sinks import append_new, to_topic_messages, upsert_latest
from roadpulse.sources.tables import RAW_TABLES
from roadpulse.sources.weather import parse_weather_current, parse_weather_forecast


# Parsed feeds as reusable stages ------------------------------------------------

def camera_payload_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "camera_payload_readings", lambda: parse_camera_payloads(
        load(spark, data_dir, "camera_payloads"), load(spark, data_dir, "device_registry"))[0])


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "sensor_readings", lambda: parse_sensor_messages(
        load(spark, data_dir, "sensor_messages"), load(spark, data_dir, "device_registry"))[0])


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment-flow rows with a flag telling whether the id came from the service."""
    return stage(spark, data_dir, "segment_rows", lambda: parse_flow_responses(
        load(spark, data_dir, "flow_responses"), keep_id_source=True)[0])


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "weather_readings", lambda: parse_weather_current(
        load(spark, data_dir, "weather_responses"), load(spark, data_dir, "device_registry"))[0])


def camera_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "camera_files", lambda: load_camera_files(
        load(spark, data_dir, "camera_readings")))


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "planned_events_current", lambda: merge_calendar_loads(
        load(spark, data_dir, "planned_events")))


# Jobs ---------------------------------------------------------------------------

def camera_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse camera edge payloads, append readings and quarantine unusable payloads."""
    readings, rejects = parse_camera_payloads(
        load(spark, data_dir, "camera_payloads"), load(spark, data_dir, "device_registry"))
    append_new(rejects, table_dir(spark, data_dir, "camera_quarantine"), ["payload_id"])
    out = camera_payload_readings(spark, data_dir)
    append_new(out, table_dir(spark, data_dir, "camera_readings_table"), ["payload_id"])
    return out


def sensor_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pushed and polled sensor messages, append readings, count drops by reason."""
    _, dropped = parse_sensor_messages(
        load(spark, data_dir, "sensor_messages"), load(spark, data_dir, "device_registry"))
    stage(spark, data_dir, "sensor_dropped_counts",
          lambda: dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("messages")))
    out = sensor_readings(spark, data_dir)
    append_new(out, table_dir(spark, data_dir, "sensor_readings_table"), ["msg_id"])
    return out


def segment_flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode segment-flow responses into segment rows and append them."""
    _, bad = parse_flow_responses(load(spark, data_dir, "flow_responses"))
    stage(spark, data_dir, "flow_unparsable_counts",
          lambda: bad.agg(F.count(F.lit(1)).alias("responses")))
    out = segment_rows(spark, data_dir).drop("has_segment_id")
    append_new(out, table_dir(spark, data_dir, "segment_flow_table"), ["response_id", "position"])
    return out


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weather per zone response; responses without ``current`` are quarantined."""
    _, rejects = parse_weather_current(
        load(spark, data_dir, "weather_responses"), load(spark, data_dir, "device_registry"))
    append_new(rejects, table_dir(spark, data_dir, "weather_quarantine"), ["response_id"])
    out = weather_readings(spark, data_dir)
    append_new(out, table_dir(spark, data_dir, "weather_table"), ["response_id"])
    return out


def forecast_ingest(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Hourly forecast rows per zone response."""
    return parse_weather_forecast(load(spark, data_dir, "weather_responses"), hours)


def event_calendar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert calendar loads into the events table, the latest load of each event winning."""
    merged = merge_calendar_loads(load(spark, data_dir, "planned_events"))
    return upsert_latest(merged, table_dir(spark, data_dir, "events_table"), "event_id", ["loaded_at", "loads"])


def camera_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed camera files of both layouts as one readings schema."""
    return camera_file_rows(spark, data_dir)


def duplicate_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor payloads delivered more than once, by MD5 of the exact text."""
    return audits.duplicate_payloads(load(spark, data_dir, "sensor_messages"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per column of every raw table."""
    return audits.null_audit({t: load(spark, data_dir, t) for t in RAW_TABLES})


def late_arrival_audit(spark: SparkSession, data_dir: str, late_seconds: float = 120.0) -> DataFrame:
    """Arrival delay per feed and event date."""
    return audits.late_arrivals({
        "detections": (load(spark, data_dir, "detections"), "frame_time"),
        "camera_readings": (load(spark, data_dir, "camera_readings"), "timestamp"),
    }, late_seconds)


def acquisition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean measure and labels seen for sensor, flow and weather acquisitions."""
    return audits.acquisition_summary(
        sensor_readings(spark, data_dir), segment_rows(spark, data_dir),
        weather_readings(spark, data_dir))


def device_coverage_gaps(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Runs of missing minutes longer than ``gap_minutes`` per camera and sensor."""
    cams = camera_file_rows(spark, data_dir).select(
        F.lit("camera").alias("source"), F.col("camera_id").alias("device_id"), "timestamp")
    sens = sensor_readings(spark, data_dir).select(
        F.lit("sensor").alias("source"), F.col("sensor_id").alias("device_id"), "timestamp")
    return audits.coverage_gaps(cams.unionByName(sens), gap_minutes)


def device_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading of every camera and sensor into the device state table."""
    cams = camera_file_rows(spark, data_dir).select(
        F.col("camera_id").alias("device_id"), F.lit("camera").alias("source"), "timestamp",
        F.col("seq").alias("tiebreak"), F.col("avg_speed_kmh").alias("speed"),
        F.col("total_vehicles").cast("double").alias("volume"))
    sens = sensor_readings(spark, data_dir).select(
        F.col("sensor_id").alias("device_id"), F.lit("sensor").alias("source"), "timestamp",
        F.col("msg_id").alias("tiebreak"), F.col("speed_kmh").alias("speed"),
        F.col("flow_veh_per_hr").cast("double").alias("volume"))
    return audits.merge_device_state(cams.unionByName(sens), table_dir(spark, data_dir, "device_latest_state"))


def publish_topics(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Every ingested reading as a JSON message on its source's topic."""
    from roadpulse.sources.sinks import publish
    msgs = (to_topic_messages(camera_payload_readings(spark, data_dir), "traffic.camera")
            .unionByName(to_topic_messages(sensor_readings(spark, data_dir), "traffic.sensor"))
            .unionByName(to_topic_messages(segment_rows(spark, data_dir).drop("has_segment_id"), "traffic.flow"))
            .unionByName(to_topic_messages(weather_readings(spark, data_dir), "traffic.weather"))
            .unionByName(to_topic_messages(current_events(spark, data_dir), "traffic.events")))
    publish(msgs, bootstrap_servers)
    return msgs


def readings_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append parsed readings of every source to a date-partitioned archive, idempotently."""
    def tagged(df, source, key_cols):
        return df.select(
            F.lit(source).alias("source"),
            F.to_date("timestamp").alias("reading_date"),
            F.concat_ws("/", *[F.col(c).cast("string") for c in key_cols]).alias("reading_key"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("reading"))
    rows = (tagged(camera_payload_readings(spark, data_dir), "camera", ["payload_id"])
            .unionByName(tagged(sensor_readings(spark, data_dir), "sensor", ["msg_id"]))
            .unionByName(tagged(segment_rows(spark, data_dir).drop("has_segment_id"), "flow",
                                ["response_id", "position"]))
            .unionByName(tagged(weather_readings(spark, data_dir), "weather", ["response_id"])))
    path = table_dir(spark, data_dir, "readings_archive")
    append_new(rows, path, ["source", "reading_date", "reading_key"], partition_by=["source", "reading_date"])
    stored = spark.read.parquet(path)
    return (stored.groupBy("source", "reading_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("source", F.col("reading_date").cast("date").alias("reading_date"), "rows"))
