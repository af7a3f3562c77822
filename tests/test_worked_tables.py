"""Cleaners, fusion and route answers against small tables worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.columns import round_minute
from roadpulse.operators import clean, fusion, graph, routing

# A Monday, in the morning peak.
T0 = dt.datetime(2026, 2, 2, 8, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=lambda r: r[:2])


def close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert list(g) == [pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in w]


def test_camera_gaps_clipping_and_index(spark):
    files = spark.createDataFrame([
        ("C1", at(0), 1, 3, 0, 1, 0, 40.0, 5, 100.0, None),
        ("C1", at(1), 2, -2, 0, 0, None, None, None, None, None),
        ("C1", at(2), 3, 8, 0, 1, 1, 60.0, -1, 300.0, None),
        ("C2", at(0), 4, 2, 0, 0, 0, None, None, None, 0.95),
    ], "camera_id string, timestamp timestamp, seq long, cars long, motorcycles long, buses long, trucks long, avg_speed_kmh double, "
       "active_tracks long, flow_rate_veh_hr double, congestion_index double").selectExpr(
        "*", "false AS incident_flag", "0L AS incident_count", "0L AS total_vehicles")
    got = clean.clean_camera(files)
    close(rows(got, "camera_id", "seq", "total_vehicles", "avg_speed_kmh", "active_tracks", "flow_rate_veh_hr", "heavy_ratio",
               "congestion_index", "congestion_level", "hour", "day_of_week", "is_peak"), [
        ("C1", 1, 4, 40.0, 5, 100.0, 0.25, 0.36, "medium", 8, 0, 1),
        ("C1", 2, 0, 50.0, 0, 200.0, 0.0, 0.1, "low", 8, 0, 1),
        ("C1", 3, 10, 60.0, 0, 300.0, 0.2, 0.4, "medium", 8, 0, 1),
        ("C2", 4, 2, None, 2, 0.0, 0.0, 0.95, "high", 8, 0, 1)])


def test_sensor_repeats_gaps_and_index(spark):
    readings = spark.createDataFrame([
        ("S1", at(0), 2, 10.0, 10.0, 10.0, 1.0, 1),
        ("S1", at(0), 1, 150.0, 50.0, -5.0, 2.0, 1),
        ("S1", at(90), 3, None, None, None, None, 0),
        ("S1", at(180), 4, 60.0, 130.0, 10.0, 4.0, 1),
        ("S2", at(0), 5, None, 20.0, None, None, 1),
    ], "sensor_id string, timestamp timestamp, msg_id long, speed_kmh double, occupancy_pct double, flow_veh_per_hr double, "
       "headway_sec double, quality_flag int")
    got = clean.clean_sensor(readings)
    close(rows(got, "sensor_id", "msg_id", "speed_kmh", "occupancy_pct", "flow_veh_per_hr", "headway_sec", "quality_flag",
               "congestion_index", "congestion_level"), [
        ("S1", 1, 120.0, 50.0, 0.0, 2.0, 1, 0.25, "low"),
        ("S1", 3, 90.0, 75.0, 5.0, 3.0, 0, 0.5, "medium"),
        ("S1", 4, 60.0, 100.0, 10.0, 4.0, 1, 0.75, "high"),
        ("S2", 5, None, 20.0, None, None, 1, None, None)])


def test_weather_gaps_and_severity(spark):
    readings = spark.createDataFrame([
        ("Z", at(0), 1, 10.0, 0.0, 10.0, 20.0, 1, "a", 0.1),
        ("Z", at(0), 9, 99.0, 99.0, 99.0, 99.0, 9, "repeat", 0.9),
        ("Z", at(60), 2, None, None, None, None, None, None, None),
        ("Z", at(120), 3, 20.0, 4.0, 0.0, 40.0, 3, "b", 0.3),
        ("Z", at(180), 4, None, 2.0, 10.0, 0.0, 3, "b", 0.3),
    ], "zone_id string, timestamp timestamp, response_id long, temperature_c double, precipitation_mm double, visibility_km double, "
       "wind_speed_kmh double, weather_code int, weather_desc string, traffic_impact double")
    close(rows(clean.clean_weather(readings), "zone_id", "response_id", "temperature_c", "precipitation_mm", "weather_severity",
               "weather_category"), [
        ("Z", 1, 10.0, 0.0, 0.1, "clear"), ("Z", 2, 15.0, 2.0, 0.55, "severe"),
        ("Z", 3, 20.0, 4.0, 1.0, "severe"), ("Z", 4, 20.0, 2.0, 0.25, "moderate")])


def test_segment_travel_time_index_against_night_speeds(spark):
    night = dt.datetime(2026, 2, 2, 23, 0)
    data = [(1, 0, "A", night, 40.0), (2, 0, "B", night + dt.timedelta(hours=3), 60.0), (3, 0, "C", at(0), 0.0),
            (4, 0, "D", at(0), 5.0), (5, 0, "E", at(0), 30.0), (6, 0, "F", at(0), None), (7, 3, "E", at(0), 30.0)]
    segments = spark.createDataFrame(
        data, "response_id long, position int, segment_id string, timestamp timestamp, current_speed_kmh double").selectExpr(
        "*", "50D AS free_flow_speed_kmh", "1D AS jam_factor", "60D AS travel_time_sec", "1D AS speed_ratio", "0D AS delay_sec")
    close(rows(clean.clean_segment_flow(segments), "response_id", "segment_id", "travel_time_index", "is_peak"), [
        (1, "A", 1.25, 0), (2, "B", 0.833, 0), (3, "C", 3.0, 1), (4, "D", 5.0, 1), (5, "E", 1.667, 1), (6, "F", 3.0, 1)])


def test_fused_minutes(spark):
    cameras = spark.createDataFrame([(at(0), 5, 0, 1, 10.0, 30.0, 0.2), (at(1), 6, 1, 2, 20.0, 40.0, 0.4)],
                                    "minute timestamp, total_vehicles long, incident_count long, active_tracks long, "
                                    "flow_rate_veh_hr double, avg_speed_camera double, congestion_camera double")
    sensors = spark.createDataFrame([(at(1), 7.0, 50.0, 20.0, 0.6), (at(2), 8.0, 60.0, 30.0, 0.9)],
                                    "minute timestamp, sensor_flow_veh_hr double, avg_speed_sensor double, avg_occupancy double, "
                                    "congestion_sensor double")
    weather_schema = ("minute timestamp, weather_severity double, weather_category string, temperature double, rainfall double, "
                      "wind_speed double")
    weather = spark.createDataFrame([(at(1), 0.3, "moderate", 37.0, 0.0, 5.0)], weather_schema)
    flow = spark.createDataFrame([(at(0), 22.0)], "minute timestamp, _gps double")
    columns = ["minute", "total_vehicles", "avg_speed_gps", "temperature", "weather_category", "humidity", "congestion_index",
               "congestion_level"]
    close(rows(fusion.fuse_congestion(cameras, sensors, weather, flow), *columns), [
        (at(0), 5, 22.0, 37.0, "hot_clear", 70.0, 0.2, "low"), (at(1), 6, 40.0, 37.0, "moderate", 70.0, 0.5, "medium"),
        (at(2), None, None, 37.0, "hot_clear", 70.0, 0.9, "high")])
    no_weather = fusion.fuse_congestion(cameras, sensors, spark.createDataFrame([], weather_schema), flow)
    assert {(r["temperature"], r["rainfall"], r["weather_severity"], r["weather_category"]) for r in no_weather.collect()} == {
        (30.0, 0.0, 0.0, "clear")}


def test_half_minutes_round_to_the_even_minute(spark):
    times = spark.createDataFrame([(at(0.5),), (at(1.5),), (at(1.25),)], "t timestamp")
    assert [r[0] for r in times.select(round_minute(times["t"])).collect()] == [at(0), at(2), at(1)]


def test_route_answer_on_a_worked_graph(spark):
    nodes = spark.createDataFrame([(1, "Alpha", 47.0, 8.0, 0.4), (2, "Beta", 47.0, 8.01, 1.6), (3, "Gamma", 47.0, 8.02, 0.8),
                                   (4, "Island", 48.0, 8.0, 1.0)],
                                  "node_id long, place_name string, latitude double, longitude double, node_factor double")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0)], "node_a long, node_b long, length_km double")
    speeds = spark.createDataFrame([(1, 2, 30.0), (2, 3, 6.0)], "node_a long, node_b long, free_flow_kmh double")
    fused = spark.createDataFrame([(T0, 0.5, 1)], "minute timestamp, congestion_index double, incident_count long")
    requests = spark.createDataFrame([(1, "alpha ", "GAMMA", at(3)), (2, "Alpha", "Island", None), (3, "Nowhere", "Beta", T0)],
                                     "request_id long, origin string, destination string, requested_time timestamp")
    resolved = routing.resolve_requests(requests, nodes)
    ok = resolved.where("status = 'ok'")
    snapshots = routing.nearest_snapshot(ok, fused)
    scores = routing.node_scores(snapshots, nodes, fused)
    close(rows(scores, "node_id", "score", "penalty"), [(1, 0.2, 0.0), (2, 0.8, 0.15), (3, 0.4, 0.0), (4, 0.5, 0.0)])
    costs = routing.edge_costs(edges, scores)
    close(rows(costs, "node_a", "node_b", "cost"), [(1, 2, 0.4575), (2, 3, 0.6675)])
    lookup = routing.observed_scores(nodes, fused)
    paths = routing.least_cost_paths(ok.join(snapshots.select("request_id", "snapshot_minute"), "request_id"), edges, nodes, lookup)
    close(rows(paths, "request_id", "hops", "cost", "status"), [(1, 2, 1.125, "ok"), (2, 0, None, "no_path")])
    legs = routing.leg_details(paths, edges, speeds, lookup)
    report = routing.route_report(requests, resolved, snapshots, paths, legs, routing.route_travel_time(legs), nodes)
    found, island, unknown = sorted(report.collect(), key=lambda r: r["request_id"])
    assert found["path"] == ["Alpha", "Beta", "Gamma"] and found["congestion_per_segment"] == [0.5, 0.6]
    # 1 km at 18 km/h and 2 km at the slowest speed of 5 km/h.
    assert (found["travel_time_mins"], found["total_distance_km"], found["overall_congestion"]) == (27.3, 3.0, 0.55)
    assert (island["status"], island["path"], unknown["status"]) == ("no_path", None, "unknown_origin")
    for source in ("ensemble", "observed"):
        blended = scores.withColumn("source", F.when(F.col("node_id") == 4, source).otherwise("observed"))
        answers = routing.route_report(requests, resolved, snapshots, paths, legs, routing.route_travel_time(legs), nodes, blended)
        assert {r["request_id"]: r["congestion_source"] for r in answers.collect()} == {1: source, 2: None, 3: None}


def test_components_of_a_long_chain(spark):
    nodes = spark.range(1, 41).withColumnRenamed("id", "node_id")
    edges = spark.range(1, 40).where("id != 30").selectExpr("id AS node_a", "id + 1 AS node_b")
    got = {(r["component_id"], r["component_size"]) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {(1, 30), (31, 10)}
