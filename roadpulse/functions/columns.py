"""Scalar helpers built from native Spark expressions.

Rounding is half to even on the decimal value (``rint(x * 10^p) / 10^p``),
clipping keeps nulls, and label scales are written once each so that the
different bin edges used by the cleaning, evaluation and routing steps never
get mixed up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or_null",
    "clip",
    "round_even",
    "row_mean",
    "safe_div",
    "round_minute",
    "hour_utc",
    "weekday_utc",
    "peak_flag",
    "haversine_km",
    "level_index",
    "level_weather",
    "level_speed",
    "level_evaluation",
    "level_route",
    "color_route",
    "weather_description",
    "WEATHER_CODES",
    "CLASS_NAMES",
    "VEHICLE_CLASSES",
]

EARTH_RADIUS_KM = 6371.0

# Weather-service codes (WMO) and the names given to them in readings.
WEATHER_CODES = {
    0: "clear",
    1: "mainly_clear",
    2: "partly_cloudy",
    3: "overcast",
    45: "fog",
    48: "icy_fog",
    51: "light_drizzle",
    53: "drizzle",
    55: "heavy_drizzle",
    61: "light_rain",
    63: "rain",
    65: "heavy_rain",
    71: "light_snow",
    73: "snow",
    75: "heavy_snow",
    80: "rain_showers",
    81: "heavy_showers",
    95: "thunderstorm",
    96: "hail_storm",
}

# Detector class ids of road vehicles and their names.
CLASS_NAMES = {2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}
VEHICLE_CLASSES = sorted(CLASS_NAMES)


def col_or_null(df, name: str, dtype: str = "double") -> Column:
    """The column if the frame has it, else a typed null (schemas differ by layout)."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit ``c`` to [lo, hi]; nulls stay null (``least``/``greatest`` would not)."""
    out = c
    if lo is not None and hi is not None:
        return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    return out


def round_even(c: Column, places: int) -> Column:
    """Round half to even at ``places`` decimals.

    The scaled value is first cleared of binary noise below 1e-6, so a value
    that is a decimal half (a mean of 0.8455 stored as 0.84549999...) is
    treated as the half it is.
    """
    scale = float(10 ** places)
    return F.rint(F.round(c.cast("double") * F.lit(scale), 6)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null for a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def row_mean(*cols: Column) -> Column:
    """Mean of the non-null values among ``cols``; null when all are null."""
    total = F.lit(0.0)
    count = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
        count = count + F.when(c.isNotNull(), 1).otherwise(0)
    return F.when(count > 0, total / count)


def round_minute(ts: Column) -> Column:
    """Nearest whole minute; exactly 30 s goes to the even minute."""
    minutes = F.rint(F.unix_micros(ts) / F.lit(60_000_000.0)).cast("long")
    return F.timestamp_micros(minutes * F.lit(60_000_000))


def hour_utc(ts: Column) -> Column:
    return F.hour(ts)


def weekday_utc(ts: Column) -> Column:
    """Day of week with Monday 0 (``dayofweek`` would give Sunday 1)."""
    return F.weekday(ts)


def peak_flag(hour: Column, evening_end: int = 19) -> Column:
    """1 in the morning peak 8-10 or the evening peak 17-``evening_end``, else 0."""
    return F.when(hour.between(8, 10) | hour.between(17, evening_end), 1).otherwise(0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km (atan2 form)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def level_index(x: Column) -> Column:
    """Camera/sensor congestion index: [0,0.3] low, (0.3,0.6] medium, (0.6,1] high."""
    return (
        F.when((x >= 0) & (x <= 0.3), "low")
        .when((x > 0.3) & (x <= 0.6), "medium")
        .when((x > 0.6) & (x <= 1.0), "high")
    )


def level_weather(x: Column) -> Column:
    """Weather severity: [0,0.2] clear, (0.2,0.5] moderate, (0.5,1] severe."""
    return (
        F.when((x >= 0) & (x <= 0.2), "clear")
        .when((x > 0.2) & (x <= 0.5), "moderate")
        .when((x > 0.5) & (x <= 1.0), "severe")
    )


def level_speed(speed: Column) -> Column:
    """Speed in km/h: <10 gridlock, <25 heavy, <45 moderate, <65 light, else free_flow."""
    return (
        F.when(speed < 10, "gridlock")
        .when(speed < 25, "heavy")
        .when(speed < 45, "moderate")
        .when(speed < 65, "light")
        .otherwise("free_flow")
    )


def level_evaluation(x: Column) -> Column:
    """Forecast score levels; anything outside [0, 1.01) counts as Severe."""
    return (
        F.when((x >= 0) & (x < 0.3), "Free Flow")
        .when((x >= 0.3) & (x < 0.6), "Moderate")
        .when((x >= 0.6) & (x < 0.8), "Heavy")
        .otherwise("Severe")
    )


EVALUATION_LEVELS = ["Free Flow", "Moderate", "Heavy", "Severe"]


def level_route(x: Column) -> Column:
    return F.when(x < 0.33, "Low").when(x < 0.66, "Medium").otherwise("High")


def color_route(x: Column) -> Column:
    return F.when(x < 0.33, "green").when(x < 0.66, "orange").otherwise("red")


def weather_description(code: Column) -> Column:
    """Name of a weather code, ``unknown`` for codes outside the list."""
    pairs = []
    for k, v in WEATHER_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code.cast("int")), F.lit("unknown"))


def two_pi_fraction(x: Column, period: float) -> Column:
    return F.lit(2 * math.pi) * x / F.lit(float(period))
