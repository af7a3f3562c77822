"""Road-sensor messages: pushed (mqtt) and polled (poll) JSON bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import level_speed
from roadpulse.sources.parsing import bad_number, is_json_object, iso_time, num, string_struct

MESSAGE_SCHEMA = string_struct("sensor_id", "ts", "timestamp", "speed", "occupancy", "flow", "headway")

READING_COLUMNS = [
    "msg_id", "channel", "sensor_id", "timestamp", "latitude", "longitude", "road_segment",
    "sensor_type", "speed_kmh", "occupancy_pct", "flow_veh_per_hr", "headway_sec",
    "quality_flag", "speed_level",
]


def parse_sensor_messages(messages: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Broker and polled JSON to typed sensor readings, plus dropped messages.

    Returns ``(readings, dropped)`` where ``dropped`` has ``msg_id`` and
    ``reason`` (``empty_body``, ``invalid_json``, ``missing_sensor_id``,
    ``bad_value``). Pushed messages carry ``ts`` in epoch milliseconds (0 or
    absent means the arrival time); polled ones an ISO ``timestamp`` and the
    sensor id of the poll. Occupancy arrives as a fraction and is stored in
    percent; out-of-range rows are kept with ``quality_flag`` 0.
    """
    m = messages.select(
        "msg_id", "channel", "polled_sensor_id", "received_at", "payload",
        is_json_object(F.col("payload")).alias("_ok"),
        F.from_json("payload", MESSAGE_SCHEMA).alias("j"),
    )
    j = F.col("j")
    is_poll = F.col("channel") == "poll"
    sensor_id = F.when(is_poll, F.col("polled_sensor_id")).otherwise(j["sensor_id"])
    bad = bad_number(j["speed"]) | bad_number(j["occupancy"]) | bad_number(j["flow"])
    bad = bad | (~is_poll & (bad_number(j["ts"]) | bad_number(j["headway"])))
    bad = bad | (is_poll & j["timestamp"].isNotNull() & iso_time(j["timestamp"]).isNull())
    reason = (F.when(F.trim(F.coalesce(F.col("payload"), F.lit(""))) == "", "empty_body")
              .when(~F.col("_ok"), "invalid_json")
              .when(sensor_id.isNull() | (sensor_id == ""), "missing_sensor_id")
              .when(bad, "bad_value"))
    m = m.withColumn("reason", reason).withColumn("sensor_id", sensor_id)
    dropped = m.where(F.col("reason").isNotNull()).select("msg_id", "reason")

    ts_ms = num(j["ts"])
    push_time = F.when(ts_ms.isNull() | (ts_ms == 0), F.col("received_at")).otherwise(
        F.timestamp_millis(ts_ms.cast("long")))
    poll_time = F.coalesce(iso_time(j["timestamp"]), F.col("received_at"))
    speed = F.coalesce(num(j["speed"]), F.lit(0.0))
    occupancy = F.coalesce(num(j["occupancy"]), F.lit(0.0))
    flow = F.coalesce(num(j["flow"]), F.lit(0.0)).cast("long")
    good = m.where(F.col("reason").isNull()).select(
        "msg_id", "channel", "sensor_id",
        F.when(is_poll, poll_time).otherwise(push_time).alias("timestamp"),
        speed.alias("speed_kmh"),
        occupancy.alias("_occ"),
        flow.alias("flow_veh_per_hr"),
        F.when(is_poll, F.lit(None).cast("double")).otherwise(num(j["headway"])).alias("headway_sec"),
    )
    good = good.withColumn(
        "quality_flag",
        F.when(F.col("speed_kmh").between(0, 200) & F.col("_occ").between(0, 1)
               & F.col("flow_veh_per_hr").between(0, 10000), 1).otherwise(0),
    ).withColumn("occupancy_pct", F.col("_occ") * 100.0).withColumn(
        "speed_level", level_speed(F.col("speed_kmh")))
    reg = registry.select(
        F.col("device_id").alias("sensor_id"), F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"), F.col("road_name").alias("_road"),
        F.col("sensor_type").alias("_type"))
    readings = good.join(reg, "sensor_id", "left").select(
        "msg_id", "channel", "sensor_id", "timestamp",
        F.coalesce("_lat", F.lit(0.0)).alias("latitude"),
        F.coalesce("_lon", F.lit(0.0)).alias("longitude"),
        F.coalesce("_road", F.lit("unknown")).alias("road_segment"),
        F.coalesce("_type", F.lit("inductive_loop")).alias("sensor_type"),
        "speed_kmh", "occupancy_pct", "flow_veh_per_hr", "headway_sec",
        F.col("quality_flag").cast("int").alias("quality_flag"), "speed_level",
    )
    return readings, dropped
