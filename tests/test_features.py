"""Minute rollups, model features, the time split and sequence windows against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import features, fusion

# A Friday, so that the series runs into the weekend.
T0 = dt.datetime(2026, 2, 6, 23, 20)
FUSED = ("minute timestamp, congestion_index double, total_vehicles long, avg_speed_camera double, avg_speed_sensor double, avg_occupancy double, "
         "sensor_flow_veh_hr double, incident_count long, flow_rate_veh_hr double, active_tracks long, weather_severity double, weather_category string, "
         "rainfall double, humidity double, wind_speed double, temperature double")


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def fused_rows() -> list[tuple]:
    """An hour with a gap, empty cells and minutes without an index."""
    rng = random.Random(3)
    maybe = lambda value: None if rng.random() < 0.2 else value
    return [(at(i), None if i % 17 == 5 else rng.random(), maybe(rng.randrange(90)), maybe(rng.uniform(5, 60)), maybe(rng.uniform(5, 60)),
             *(maybe(rng.random()) for _ in range(2)), maybe(rng.randrange(3)), maybe(rng.random()), maybe(rng.randrange(9)), maybe(rng.random()),
             maybe(rng.choice(["rain", "clear", "snow"])), *(maybe(rng.random()) for _ in range(4))) for i in range(60) if not 20 < i < 24]


def expected_features(rows: list[tuple]) -> dict:
    names = [column.split()[0] for column in FUSED.split(", ")]
    rows = [dict(zip(names, row)) for row in rows if row[1] is not None]
    speeds = [[x for x in (r["avg_speed_camera"], r["avg_speed_sensor"]) if x is not None] or [30.0] for r in rows]
    speeds = [sum(x) / len(x) for x in speeds]
    scores = [r["congestion_index"] for r in rows]
    codes = {name: i for i, name in enumerate(sorted({r["weather_category"] for r in rows} - {None}))}
    out = {}
    for i, r in enumerate(rows[12:], 12):
        t = r["minute"]
        waves = {f"{name}_{wave.__name__}": wave(2 * math.pi * value / period) for wave in (math.sin, math.cos)
                 for name, value, period in (("hour", t.hour, 24), ("dow", t.weekday(), 7), ("month", t.month, 12))}
        known = {name: r[name] or 0.0 for name in ("incident_count", "flow_rate_veh_hr", "active_tracks", "weather_severity", "rainfall", "humidity",
                                                    "wind_speed", "temperature")}
        out[t] = waves | known | {
            "vehicle_count": r["total_vehicles"] or 0, "avg_speed": speeds[i], "occupancy": r["avg_occupancy"] or 0, "sensor_flow": r["sensor_flow_veh_hr"] or 0,
            "weather_encoded": codes.get(r["weather_category"], 0), "is_peak_hour": 0, "is_weekend": float(t.weekday() >= 5), "segment_hash": 75,
            "rain_x_vehicles": (r["rainfall"] or 0) * (r["total_vehicles"] or 0), "temp_x_hour": (r["temperature"] or 0) * t.hour,
            **{f"congestion_lag_{n}": scores[i - n] for n in (1, 2, 3, 6, 12)}, **{f"speed_lag_{n}": speeds[i - n] for n in (1, 2, 3)},
            **{f"congestion_rollmean_{n}": statistics.fmean(scores[i - n:i]) for n in (3, 6)},
            **{f"speed_rollstd_{n}": statistics.stdev(speeds[i - n:i]) for n in (3, 6)}, features.TARGET: scores[i]}
    return out


def test_features_equal_plain_python(spark):
    rows = fused_rows()
    want = expected_features(rows)
    found = {r["minute"]: r.asDict() for r in features.congestion_features(spark.createDataFrame(rows, FUSED)).collect()}
    assert found.keys() == want.keys() and len(features.FEATURES) == 36
    for minute, row in found.items():
        assert {name: row[name] for name in row if name != "minute"} == pytest.approx(want[minute])


def test_absent_columns_count_as_empty_cells(spark):
    rows = [(row[0], row[1]) for row in fused_rows()]
    bare = spark.createDataFrame(rows, "minute timestamp, congestion_index double")
    empty = spark.createDataFrame([row + (None,) * 14 for row in rows], FUSED)
    found = features.congestion_features(bare).collect()
    assert found == features.congestion_features(empty).collect() and {r["avg_speed"] for r in found} == {30.0}


def test_split_keeps_the_latest_minutes_for_validation(spark):
    times = spark.createDataFrame([(at(i % 11),) for i in range(22)], "minute timestamp")
    found = {r["minute"]: r["split"] for r in features.chronological_split(times).collect()}
    assert found == {at(i): "train" if i < 8 else "validation" for i in range(11)}


def test_node_series_fills_gaps_and_windows_follow_it(spark):
    rows = [(1, at(1), 10, 20.0, 40.0, 0.5, None, 3.0), (1, at(3), 30, None, None, 0.7, 1.0, None), (2, at(0), None, None, None, 0.1, None, None),
            (2, at(2), 5, 9.0, None, 0.2, None, None)]
    fused = spark.createDataFrame(rows, "node_id long, minute timestamp, total_vehicles long, avg_speed_camera double, avg_speed_sensor double, "
                                        "congestion_index double, rainfall double, temperature double")
    series = features.node_series(fused).cache()
    found = {(r["node_id"], r["minute"]): (r["features"], r["target"]) for r in series.collect()}
    one = [[10.0, 30.0, 0.5, 1.0, 3.0, 23.0]] * 3 + [[30.0, 30.0, 0.7, 1.0, 3.0, 23.0]]
    two = [[5.0, 9.0, x, 0.0, 0.0, 23.0] for x in (0.1, 0.1, 0.2, 0.2)]
    assert found == {(node, at(i)): (values, values[2]) for node, series_of in ((1, one), (2, two)) for i, values in enumerate(series_of)}
    samples = {(r["node_id"], r["target_minute"]): (r["inputs"], r["target"]) for r in features.sequence_windows(series, 3).collect()}
    assert samples == {(1, at(3)): (one[:3], 0.7), (2, at(3)): (two[:3], 0.2)}
    windows = {(r["node_id"], r["minute"]): r["window"] for r in features.inference_windows(series, 3).collect()}
    assert windows == {(node, at(i)): ([s[0]] * 2 + s)[i:i + 3] for node, s in ((1, one), (2, two)) for i in range(4)}


def test_windows_look_back_beyond_their_span(spark, monkeypatch):
    """Spans of four steps: no window sees more than its span and what leads up to it, and all have their earlier steps."""
    monkeypatch.setattr(features, "SPAN_STEPS", 4)
    series = spark.createDataFrame([(node, at(i), [float(100 * node + i)], float(100 * node + i)) for node in (1, 2) for i in range(11)],
                                   "node_id long, minute timestamp, features array<double>, target double").cache()
    assert max(r["count"] for r in features.in_spans(series, 3).groupBy("node_id", "span").count().collect()) == 7
    value = lambda node, i: [float(100 * node + max(i, 0))]
    steps = [(node, i) for node in (1, 2) for i in range(11)]
    samples = {(r["node_id"], r["target_minute"]): (r["inputs"], r["target"]) for r in features.sequence_windows(series, 3).collect()}
    assert samples == {(node, at(i)): ([value(node, i - k) for k in (3, 2, 1)], value(node, i)[0]) for node, i in steps if i >= 3}
    windows = {(r["node_id"], r["minute"]): r["window"] for r in features.inference_windows(series, 3).collect()}
    assert windows == {(node, at(i)): [value(node, i - k) for k in (2, 1, 0)] for node, i in steps}
    last = sorted(map(tuple, features.last_values(series).collect()))
    assert last == [(node, at(i), value(node, i)[0], value(node, i - 1)[0]) for node, i in steps if i]


def test_minute_rollups(spark):
    camera = spark.createDataFrame([(at(0.2), 5, None, True, 2, 60.0, 30.0, 0.2), (at(0.4), None, 3, True, None, None, None, 0.4), (at(1), None, None, None, None, None, None, None)],
                                   "timestamp timestamp, total_vehicles long, incident_count long, incident_flag boolean, active_tracks long, "
                                   "flow_rate_veh_hr double, avg_speed_kmh double, congestion_index double")
    assert sorted(map(tuple, fusion.camera_minutes(camera).collect())) == [
        (at(0), 5, 4, 2, 60.0, 30.0, pytest.approx(0.3)), (at(1), 0, 0, 0, 0.0, None, None)]
    sensor = spark.createDataFrame([(at(0), 100, 40.0, 10.0, 0.2), (at(0.3), 50, None, 20.0, 0.6)],
                                   "timestamp timestamp, flow_veh_per_hr long, speed_kmh double, occupancy_pct double, congestion_index double")
    assert list(map(tuple, fusion.sensor_minutes(sensor).collect())) == [(at(0), 150.0, 40.0, 15.0, pytest.approx(0.4))]
    weather = spark.createDataFrame([(at(0.3), "a", 0.9, "snow", 1.0, 2.0, 3.0), (at(0), "c", 0.5, "rain", 1.0, 2.0, 3.0), (at(0), "b", 0.1, "clear", 7.0, 0.0, 4.0)],
                                    "timestamp timestamp, zone_id string, weather_severity double, weather_category string, temperature_c double, "
                                    "precipitation_mm double, wind_speed_kmh double")
    assert list(map(tuple, fusion.weather_minutes(weather).collect())) == [(at(0), 0.1, "clear", 7.0, 0.0, 4.0)]
    segments = spark.range(3).select(F.lit(at(0)).alias("timestamp"), (F.col("id") * 10.0).alias("current_speed_kmh"))
    assert list(map(tuple, fusion.gps_minutes(segments).collect())) == [(at(0), 10.0)]
