"""Model inputs: the 36-feature table, the time split, node series and sequence windows.

The network-wide feature table is one row per minute; its lags and rolling
statistics are row-based windows in minute order. That series grows with the
time span, not with the number of devices, so a single ordered window over it
stays small (one row per minute of the covered span).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.columns import peak_flag, row_mean, weekday_utc
from roadpulse.operators.series import fill_forward_backward

FEATURES = [
    "vehicle_count", "avg_speed", "occupancy", "sensor_flow", "incident_count", "flow_rate_veh_hr",
    "active_tracks", "weather_severity", "weather_encoded", "rainfall", "humidity", "wind_speed",
    "temperature", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "is_peak_hour", "is_weekend", "congestion_lag_1", "congestion_lag_2", "congestion_lag_3",
    "congestion_lag_6", "congestion_lag_12", "speed_lag_1", "speed_lag_2", "speed_lag_3",
    "congestion_rollmean_3", "congestion_rollmean_6", "speed_rollstd_3", "speed_rollstd_6",
    "rain_x_vehicles", "temp_x_hour", "segment_hash",
]
TARGET = "congestion_score"
# Columns of the fused table that a city may lack; their features then take the values of empty cells.
OPTIONAL = {
    "total_vehicles": "long", "avg_speed_camera": "double", "avg_speed_sensor": "double", "avg_occupancy": "double",
    "sensor_flow_veh_hr": "double", "incident_count": "long", "flow_rate_veh_hr": "double", "active_tracks": "long",
    "weather_severity": "double", "weather_category": "string", "rainfall": "double", "humidity": "double",
    "wind_speed": "double", "temperature": "double",
}
WARMUP_ROWS = 12
# Windows over node series run in spans of so many steps, and a task takes so many rows, about.
SPAN_STEPS = 1440
TASK_ROWS = 500_000
SEGMENT_HASH = 75.0


def category_codes(fused: DataFrame) -> DataFrame:
    """Weather category to its 0-based position among the sorted distinct categories."""
    cats = fused.where(F.col("weather_category").isNotNull()).select("weather_category").distinct()
    return cats.withColumn("weather_encoded",
                           (F.row_number().over(Window.orderBy("weather_category")) - 1).cast("double"))


def congestion_features(fused: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """The 36 features and target per minute of the fused network table.

    Empty cells count as 0, and as 30 km/h where no speed is known. So do all columns of ``OPTIONAL`` that ``fused`` lacks.
    """
    df = fused.where(F.col("congestion_index").isNotNull()).withColumns(
        {name: F.lit(None).cast(kind) for name, kind in OPTIONAL.items() if name not in fused.columns})
    if codes is None:
        codes = category_codes(df)
    df = df.join(F.broadcast(codes), "weather_category", "left")
    hour = F.hour("minute")
    dow = weekday_utc(F.col("minute"))
    month = F.month("minute")
    speed = F.coalesce(row_mean(F.col("avg_speed_camera"), F.col("avg_speed_sensor")), F.lit(30.0))
    base = df.select(
        "minute", F.col("congestion_index").alias(TARGET),
        F.col("total_vehicles").cast("double").alias("vehicle_count"), speed.alias("avg_speed"),
        F.col("avg_occupancy").alias("occupancy"), F.col("sensor_flow_veh_hr").alias("sensor_flow"),
        F.col("incident_count").cast("double").alias("incident_count"), "flow_rate_veh_hr",
        F.col("active_tracks").cast("double").alias("active_tracks"), "weather_severity",
        "weather_encoded", "rainfall", "humidity", "wind_speed", "temperature",
        hour.alias("_hour"), dow.alias("_dow"), month.alias("_month"))
    two_pi = 2 * math.pi
    base = base.withColumns({
        "hour_sin": F.sin(two_pi * F.col("_hour") / 24), "hour_cos": F.cos(two_pi * F.col("_hour") / 24),
        "dow_sin": F.sin(two_pi * F.col("_dow") / 7), "dow_cos": F.cos(two_pi * F.col("_dow") / 7),
        "month_sin": F.sin(two_pi * F.col("_month") / 12), "month_cos": F.cos(two_pi * F.col("_month") / 12),
        "is_peak_hour": peak_flag(F.col("_hour"), evening_end=20).cast("double"),
        "is_weekend": F.when(F.col("_dow") >= 5, 1.0).otherwise(0.0),
    })
    w = Window.orderBy("minute")
    lags = {f"congestion_lag_{n}": F.lag(TARGET, n).over(w) for n in (1, 2, 3, 6, 12)}
    lags.update({f"speed_lag_{n}": F.lag("avg_speed", n).over(w) for n in (1, 2, 3)})
    for n in (3, 6):
        prev = w.rowsBetween(-n, -1)
        lags[f"congestion_rollmean_{n}"] = F.avg(TARGET).over(prev)
        lags[f"speed_rollstd_{n}"] = F.coalesce(F.stddev_samp("avg_speed").over(prev), F.lit(0.0))
    lags["_row"] = F.row_number().over(w)
    base = base.withColumns(lags)
    base = base.withColumns({
        "rain_x_vehicles": F.col("rainfall") * F.col("vehicle_count"),
        "temp_x_hour": F.col("temperature") * F.col("_hour"),
        "segment_hash": F.lit(SEGMENT_HASH),
    })
    base = base.where(F.col("_row") > WARMUP_ROWS)
    return base.select("minute", TARGET, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                           for c in FEATURES])


def chronological_split(times: DataFrame, time_col: str = "minute", train_fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction x n) distinct times are train, the rest validation."""
    t = times.select(time_col).distinct()
    w = Window.orderBy(time_col)
    t = t.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    split = F.when(F.col("_pos") <= F.floor(F.col("_n") * train_fraction), "train").otherwise("validation")
    return t.select(time_col, split.alias("split"))


NODE_FEATURES = ["total_vehicles", "avg_speed", "congestion_index", "rainfall", "temperature", "hour"]


def node_series(node_fused: DataFrame) -> DataFrame:
    """Complete (minute x node) grid of feature vectors and targets, gaps filled per node.

    The minutes of the grid are the distinct minutes of the fused table.
    """
    minutes = node_fused.select("minute").distinct()
    nodes = node_fused.select("node_id").distinct()
    grid = nodes.crossJoin(minutes)
    vals = node_fused.select(
        "node_id", "minute", F.col("total_vehicles").cast("double").alias("total_vehicles"),
        row_mean(F.col("avg_speed_camera"), F.col("avg_speed_sensor")).alias("avg_speed"),
        "congestion_index", "rainfall", "temperature")
    g = grid.join(vals, ["node_id", "minute"], "left")
    cols = ["total_vehicles", "avg_speed", "congestion_index", "rainfall", "temperature"]
    g = fill_forward_backward(g, ["node_id"], ["minute"], cols)
    g = g.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})
    g = g.withColumn("hour", F.hour("minute").cast("double"))
    return g.select("minute", "node_id", F.array(*[F.col(c) for c in NODE_FEATURES]).alias("features"),
                    F.col("congestion_index").alias("target"))


def in_spans(series: DataFrame, before: int) -> DataFrame:
    """The rows of a full grid of ``minute, node_id`` in spans of time, each with the ``before`` steps that lead up to it.

    Adds ``step``, the place of the minute in the grid, ``span``, and ``own``, which is false for the rows that lead up to a span. A window per node and span looks back on
    as much as one over the node's whole series, but no task has to hold such a series, and the number of tasks grows with the rows.
    """
    step, span = F.col("step"), F.floor(F.col("step") / SPAN_STEPS)
    # One row for each minute of the grid, so it can be broadcast.
    steps = series.select(F.col("minute").alias("_minute")).distinct().withColumn("step", F.row_number().over(Window.orderBy("_minute")) - 1)
    spans = F.when(step % SPAN_STEPS >= SPAN_STEPS - before, F.array(span, span + 1)).otherwise(F.array(span))
    steps = steps.withColumn("span", F.explode(spans)).withColumn("own", F.col("span") == span)
    tasks = max(series.sparkSession.sparkContext.defaultParallelism, series.count() // TASK_ROWS)
    return series.join(F.broadcast(steps), F.col("minute").eqNullSafe(F.col("_minute"))).drop("_minute").repartition(tasks, "node_id", "span")


def last_values(series: DataFrame) -> DataFrame:
    """Each step's target as ``actual`` and the one before it as ``predicted``, for every row but a node's first."""
    w = Window.partitionBy("node_id", "span").orderBy("minute")
    s = in_spans(series.select("node_id", "minute", "target"), 1).withColumns({"predicted": F.lag("target").over(w), "_row": F.row_number().over(w)})
    # The first row of a span is the one that leads up to it, or the node's first.
    return s.where("_row > 1").select("node_id", "minute", F.col("target").alias("actual"), "predicted")


def sequence_windows(series: DataFrame, seq_len: int = 12) -> DataFrame:
    """Samples of ``seq_len`` consecutive steps of a node and the next step's target."""
    w = Window.partitionBy("node_id", "span").orderBy("minute")
    s = in_spans(series, seq_len).withColumn("_inputs", F.collect_list("features").over(w.rowsBetween(-seq_len, -1)))
    s = s.where(F.col("own") & (F.size("_inputs") == seq_len))
    return s.select("node_id", F.col("minute").alias("target_minute"), F.col("_inputs").alias("inputs"), "target")


def inference_windows(series: DataFrame, seq_len: int = 12) -> DataFrame:
    """The ``seq_len`` steps ending at each row, left-padded with the node's first step."""
    w = Window.partitionBy("node_id", "span").orderBy("minute")
    s = in_spans(series, seq_len - 1).withColumn("_w", F.collect_list("features").over(w.rowsBetween(-(seq_len - 1), 0))).where("own")
    # Only windows at the start of a series are short, and these begin with its first step.
    pad = F.array_repeat(F.get("_w", F.lit(0)), F.lit(seq_len) - F.size("_w"))
    return s.select("node_id", "minute", F.concat(pad, F.col("_w")).alias("window"))
