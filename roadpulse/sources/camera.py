"""Camera feeds: edge-device JSON payloads and landed per-minute files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.columns import col_or_null
from roadpulse.sources.parsing import bad_bool, bad_number, is_json_object, iso_time, num, string_struct

PAYLOAD_SCHEMA = string_struct(
    "camera_id", "timestamp", "counts", "avg_speed_kmh", "flow_rate_veh_hr",
    "incident_flag", "incident_count", "active_tracks", "confidence",
)
COUNTS_SCHEMA = string_struct("car", "motorcycle", "bus", "truck")

READING_COLUMNS = [
    "payload_id", "camera_id", "timestamp", "latitude", "longitude", "cars", "motorcycles",
    "buses", "trucks", "total", "avg_speed_kmh", "flow_rate_veh_hr", "incident_flag",
    "incident_count", "active_tracks", "confidence", "registered",
]


def parse_camera_payloads(payloads: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edge JSON to typed camera readings, plus the quarantined payloads.

    Returns ``(readings, rejects)``. A payload is rejected when it is not a
    JSON object (``invalid_json``), has no camera id (``missing_camera_id``) or
    holds a present value that is not a number/time where one is expected
    (``bad_value``). Absent counts are 0, absent measures 0, absent flag false,
    absent time the arrival time. Position comes from the registry, 0.0 when
    the camera is not registered.
    """
    p = payloads.select(
        "payload_id", "received_at", "payload",
        is_json_object(F.col("payload")).alias("_ok"),
        F.from_json("payload", PAYLOAD_SCHEMA).alias("j"),
    )
    p = p.withColumn("c", F.from_json("j.counts", COUNTS_SCHEMA))
    j, c = F.col("j"), F.col("c")
    numeric = [j[n] for n in ("avg_speed_kmh", "flow_rate_veh_hr", "incident_count",
                              "active_tracks", "confidence")]
    numeric += [c[n] for n in ("car", "motorcycle", "bus", "truck")]
    bad_value = F.lit(False)
    for x in numeric:
        bad_value = bad_value | bad_number(x)
    bad_value = (bad_value | bad_bool(j["incident_flag"])
                 | (j["timestamp"].isNotNull() & iso_time(j["timestamp"]).isNull())
                 | (j["counts"].isNotNull() & ~is_json_object(j["counts"])))
    reason = (F.when(~F.col("_ok"), "invalid_json")
              .when(j["camera_id"].isNull() | (j["camera_id"] == ""), "missing_camera_id")
              .when(bad_value, "bad_value"))
    p = p.withColumn("reason", reason)
    rejects = p.where(F.col("reason").isNotNull()).select("payload_id", "reason")

    def count(name):
        return F.coalesce(num(c[name]), F.lit(0.0)).cast("long")

    good = p.where(F.col("reason").isNull()).select(
        "payload_id",
        j["camera_id"].alias("camera_id"),
        F.coalesce(iso_time(j["timestamp"]), F.col("received_at")).alias("timestamp"),
        count("car").alias("cars"),
        count("motorcycle").alias("motorcycles"),
        count("bus").alias("buses"),
        count("truck").alias("trucks"),
        F.coalesce(num(j["avg_speed_kmh"]), F.lit(0.0)).alias("avg_speed_kmh"),
        F.coalesce(num(j["flow_rate_veh_hr"]), F.lit(0.0)).alias("flow_rate_veh_hr"),
        F.coalesce(j["incident_flag"].try_cast("boolean"), F.lit(False)).alias("incident_flag"),
        F.coalesce(num(j["incident_count"]), F.lit(0.0)).cast("long").alias("incident_count"),
        F.coalesce(num(j["active_tracks"]), F.lit(0.0)).cast("long").alias("active_tracks"),
        F.coalesce(num(j["confidence"]), F.lit(0.0)).alias("confidence"),
    ).withColumn("total", F.col("cars") + F.col("motorcycles") + F.col("buses") + F.col("trucks"))

    reg = registry.select(F.col("device_id").alias("camera_id"),
                          F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                          F.lit(True).alias("_reg"))
    readings = good.join(reg, "camera_id", "left").select(
        "payload_id", "camera_id", "timestamp",
        F.coalesce("_lat", F.lit(0.0)).alias("latitude"),
        F.coalesce("_lon", F.lit(0.0)).alias("longitude"),
        "cars", "motorcycles", "buses", "trucks", "total", "avg_speed_kmh", "flow_rate_veh_hr",
        "incident_flag", "incident_count", "active_tracks", "confidence",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
    )
    return readings, rejects


CAMERA_FILE_COLUMNS = [
    ("seq", "bigint"), ("camera_id", "string"), ("timestamp", "timestamp"),
    ("source_file", "string"), ("latitude", "double"), ("longitude", "double"),
    ("cars", "bigint"), ("motorcycles", "bigint"), ("buses", "bigint"), ("trucks", "bigint"),
    ("total_vehicles", "bigint"), ("avg_speed_kmh", "double"), ("flow_rate_veh_hr", "double"),
    ("incident_flag", "boolean"), ("incident_count", "bigint"), ("confidence", "double"),
    ("active_tracks", "bigint"), ("congestion_index", "double"),
]


def load_camera_files(readings: DataFrame) -> DataFrame:
    """Both landed camera-file layouts in one schema, first row per (camera, time).

    ``total_vehicles`` is the first layout's ``total`` where present, else the
    second layout's ``total_vehicles``. Of rows sharing (camera_id, timestamp)
    the one with the smallest ``seq`` wins, so exact repeats collapse and later
    corrections are ignored. No cleaning happens here.
    """
    total = F.coalesce(col_or_null(readings, "total", "bigint"),
                       col_or_null(readings, "total_vehicles", "bigint"))
    cols = []
    for name, dtype in CAMERA_FILE_COLUMNS:
        if name == "total_vehicles":
            cols.append(total.cast(dtype).alias(name))
        else:
            cols.append(col_or_null(readings, name, dtype).cast(dtype).alias(name))
    typed = readings.select(*cols)
    rest = [n for n, _ in CAMERA_FILE_COLUMNS if n not in ("camera_id", "timestamp")]
    first = typed.groupBy("camera_id", "timestamp").agg(
        F.min_by(F.struct(*rest), F.col("seq")).alias("r"))
    return first.select(*[
        F.col(n) if n in ("camera_id", "timestamp") else F.col(f"r.{n}").alias(n)
        for n, _ in CAMERA_FILE_COLUMNS
    ])
