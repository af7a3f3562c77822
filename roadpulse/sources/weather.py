"""Weather-service responses: current conditions and hourly forecasts per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.columns import round_even, weather_description
from roadpulse.sources.parsing import is_json_object, num, string_struct

_S = T.StringType()
_A = T.ArrayType(T.StringType())
CURRENT = string_struct("time", "interval", "temperature_2m", "precipitation", "visibility",
                        "wind_speed_10m", "weather_code")
HOURLY = T.StructType([T.StructField(n, _A) for n in (
    "time", "temperature_2m", "precipitation", "visibility", "wind_speed_10m", "weather_code")])
BODY_SCHEMA = T.StructType([
    T.StructField("latitude", _S), T.StructField("longitude", _S),
    T.StructField("utc_offset_seconds", _S), T.StructField("timezone_abbreviation", _S),
    T.StructField("current", CURRENT), T.StructField("hourly", HOURLY),
])

WEATHER_COLUMNS = [
    "response_id", "zone_id", "timestamp", "latitude", "longitude", "temperature_c",
    "precipitation_mm", "visibility_km", "wind_speed_kmh", "weather_code", "weather_desc",
    "traffic_impact",
]


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", "zone_id", "fetched_at",
        is_json_object(F.col("body")).alias("_ok"),
        F.from_json("body", BODY_SCHEMA).alias("b"),
    )


def _local_to_utc(local_text, offset_seconds):
    """Local wall time minus the body's UTC offset (0 when absent)."""
    local = F.try_to_timestamp(local_text)
    return F.timestamp_micros(F.unix_micros(local) - offset_seconds.cast("long") * F.lit(1_000_000))


def traffic_impact(rain_mm, visibility_km, code) -> "F.Column":
    """Rain, low visibility and severe codes add up to an impact score capped at 1."""
    rain = (F.when(rain_mm > 10, 0.30).when(rain_mm > 5, 0.20).when(rain_mm > 1, 0.10)
            .when(rain_mm > 0, 0.05).otherwise(0.0))
    vis = (F.when(visibility_km < 0.2, 0.40).when(visibility_km < 1, 0.20)
           .when(visibility_km < 4, 0.05).otherwise(0.0))
    severe = F.when(code >= 95, 0.25).otherwise(0.0)
    frozen = F.when(code.between(70, 79), 0.35).otherwise(0.0)
    return round_even(F.least(F.lit(1.0), rain + vis + severe + frozen), 3)


def parse_weather_current(responses: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``current`` object of each response as a typed zone reading.

    Returns ``(readings, rejects)``; responses that do not parse or lack
    ``current`` are rejected. Defaults: 20 °C, no rain, no wind, code 0 and
    10 km visibility; visibility in the body is in metres.
    """
    p = _parsed(responses)
    b = F.col("b")
    rejects = p.where(~F.col("_ok") | b["current"].isNull()).select(
        "response_id", F.when(~F.col("_ok"), "invalid_json").otherwise("missing_current").alias("reason"))
    cur = b["current"]
    offset = F.coalesce(num(b["utc_offset_seconds"]), F.lit(0.0))
    code = F.coalesce(num(cur["weather_code"]), F.lit(0.0)).try_cast("int")
    vis_m = num(cur["visibility"])
    ok = p.where(F.col("_ok") & b["current"].isNotNull()).select(
        "response_id", "zone_id",
        F.coalesce(_local_to_utc(cur["time"], offset), F.col("fetched_at")).alias("timestamp"),
        num(b["latitude"]).alias("_blat"), num(b["longitude"]).alias("_blon"),
        F.coalesce(num(cur["temperature_2m"]), F.lit(20.0)).alias("temperature_c"),
        F.coalesce(num(cur["precipitation"]), F.lit(0.0)).alias("precipitation_mm"),
        F.coalesce(vis_m / 1000.0, F.lit(10.0)).alias("visibility_km"),
        F.coalesce(num(cur["wind_speed_10m"]), F.lit(0.0)).alias("wind_speed_kmh"),
        code.alias("weather_code"),
    )
    ok = ok.withColumn("weather_desc", weather_description(F.col("weather_code"))).withColumn(
        "traffic_impact",
        traffic_impact(F.col("precipitation_mm"), F.col("visibility_km"), F.col("weather_code")))
    reg = registry.select(F.col("device_id").alias("zone_id"), F.col("latitude").alias("_rlat"),
                          F.col("longitude").alias("_rlon"))
    readings = ok.join(reg, "zone_id", "left").select(
        "response_id", "zone_id", "timestamp",
        F.coalesce("_rlat", "_blat").alias("latitude"),
        F.coalesce("_rlon", "_blon").alias("longitude"),
        "temperature_c", "precipitation_mm", "visibility_km", "wind_speed_kmh",
        "weather_code", "weather_desc", "traffic_impact",
    )
    return readings, rejects


def parse_weather_forecast(responses: DataFrame, hours: int = 24) -> DataFrame:
    """One row per response and forecast hour from the parallel hourly arrays.

    A missing array, a short array or a null element takes the default for
    that hour only; visibility stays in metres.
    """
    p = _parsed(responses).where(F.col("_ok") & F.col("b.hourly").isNotNull())
    h = F.col("b.hourly")
    offset = F.coalesce(num(F.col("b.utc_offset_seconds")), F.lit(0.0))
    p = p.select("response_id", "zone_id", "fetched_at", h.alias("h"), offset.alias("_off"),
                 F.posexplode(F.slice(h["time"], 1, hours)).alias("hour_index", "_t"))
    h = F.col("h")
    i = F.col("hour_index")

    def elem(name, default):
        return F.coalesce(num(F.get(h[name], i)), F.lit(default))

    return p.select(
        "response_id", "zone_id", "fetched_at", i.cast("int").alias("hour_index"),
        _local_to_utc(F.col("_t"), F.col("_off")).alias("forecast_time"),
        elem("temperature_2m", 20.0).alias("temperature_c"),
        elem("precipitation", 0.0).alias("precipitation_mm"),
        elem("visibility", 10000.0).alias("visibility_m"),
        elem("wind_speed_10m", 0.0).alias("wind_speed_kmh"),
        elem("weather_code", 0.0).try_cast("int").alias("weather_code"),
    )
