"""Column helpers: rounding, clipping, minute rounding, label edges, distances."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from roadpulse.functions.columns import (
    clip, haversine_km, level_evaluation, level_index, level_route, level_speed, level_weather,
    round_even, round_minute, row_mean, weather_description,
)


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_round_even_halves(spark):
    df = one_col(spark, [0.8455, 0.8465, 1.25, 2.5, -0.0005, None, 0.12344])
    got = [r[0] for r in df.select(round_even(F.col("x"), 3)).collect()]
    assert got[:5] == [0.846, 0.846, 1.25, 2.5, -0.0]
    assert got[5] is None
    assert got[6] == 0.123
    assert [r[0] for r in one_col(spark, [2.5, 3.5, 0.5]).select(round_even(F.col("x"), 0)).collect()] == [2.0, 4.0, 0.0]


def test_clip_keeps_nulls(spark):
    df = one_col(spark, [None, -3.0, 4.0, 99.0])
    got = [r[0] for r in df.select(clip(F.col("x"), 0.0, 10.0)).collect()]
    assert got == [None, 0.0, 4.0, 10.0]


def test_round_minute_half_goes_to_even(spark):
    base = dt.datetime(2026, 2, 2, 0, 0, 0)
    times = [base + dt.timedelta(seconds=s) for s in (30, 90, 29, 31, 150)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in df.select(round_minute(F.col("t"))).collect()]
    assert got == [base, base + dt.timedelta(minutes=2), base, base + dt.timedelta(minutes=1),
                   base + dt.timedelta(minutes=2)]


def test_label_edges(spark):
    df = one_col(spark, [0.0, 0.3, 0.30001, 0.6, 0.61, 1.0, 1.01, -0.1, None])
    got = [r[0] for r in df.select(level_index(F.col("x"))).collect()]
    assert got == ["low", "low", "medium", "medium", "high", "high", None, None, None]
    sev = [r[0] for r in one_col(spark, [0.2, 0.21, 0.5, 0.51, 1.2]).select(level_weather(F.col("x"))).collect()]
    assert sev == ["clear", "moderate", "moderate", "severe", None]
    ev = [r[0] for r in one_col(spark, [0.1, 0.3, 0.6, 0.8, 1.0, -0.2]).select(level_evaluation(F.col("x"))).collect()]
    assert ev == ["Free Flow", "Moderate", "Heavy", "Severe", "Severe", "Severe"]
    sp = [r[0] for r in one_col(spark, [9.9, 10.0, 24.9, 44.0, 64.9, 65.0]).select(level_speed(F.col("x"))).collect()]
    assert sp == ["gridlock", "heavy", "heavy", "moderate", "light", "free_flow"]
    rl = [r[0] for r in one_col(spark, [0.32, 0.33, 0.65, 0.66]).select(level_route(F.col("x"))).collect()]
    assert rl == ["Low", "Medium", "Medium", "High"]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (1.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(row_mean(F.col("a"), F.col("b"))).collect()]
    assert got == [1.0, None, 1.5]


def test_haversine_one_degree_of_latitude(spark):
    df = spark.createDataFrame([(47.0, 8.0, 48.0, 8.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(km, 6371 * math.pi / 180, rel_tol=1e-9)


def test_weather_codes(spark):
    df = one_col(spark, [0, 45, 96, 99, None], "int")
    got = [r[0] for r in df.select(weather_description(F.col("x"))).collect()]
    assert got == ["clear", "fog", "hail_storm", "unknown", "unknown"]
