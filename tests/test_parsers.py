"""Feed parsers on small made-up payloads, including malformed ones."""

from __future__ import annotations

import datetime as dt
import json

from roadpulse.sources.camera import load_camera_files, parse_camera_payloads
from roadpulse.sources.flow import parse_flow_responses
from roadpulse.sources.sensor import parse_sensor_messages
from roadpulse.sources.weather import parse_weather_current, parse_weather_forecast

T0 = dt.datetime(2026, 2, 3, 5, 0, 0)


def registry(spark):
    # Made-up devices for the tests.
    return spark.createDataFrame(
        [("CAM-1", "camera", 7, 47.0, 8.0, "Elm Street", None, T0),
         ("SEN-1", "sensor", 8, 47.1, 8.1, "Oak Street", None, T0),
         ("ZN-1", "weather_zone", None, 47.2, 8.2, None, None, T0)],
        "device_id string, device_type string, node_id long, latitude double, longitude double, "
        "road_name string, sensor_type string, installed_at timestamp")


def test_camera_payloads(spark):
    good = {"camera_id": "CAM-1", "timestamp": "2026-02-03T05:53:00Z",
            "counts": {"car": 14, "motorcycle": "1", "bus": 2}, "avg_speed_kmh": "54.7", "extra": 1}
    payloads = [
        (1, json.dumps(good)),
        (2, json.dumps({"camera_id": "CAM-9", "timestamp": "2026-02-03T06:00:00+01:00"})),
        (3, '{"camera_id": "CAM-1", "counts": {"car": 3'),
        (4, json.dumps({"timestamp": "2026-02-03T05:53:00"})),
        (5, json.dumps({"camera_id": "CAM-1", "avg_speed_kmh": "fast"})),
        (6, json.dumps({"camera_id": "CAM-1"})),
        (7, json.dumps({"camera_id": ""})),
    ]
    df = spark.createDataFrame([(i, T0, p) for i, p in payloads], "payload_id long, received_at timestamp, payload string")
    readings, rejects = parse_camera_payloads(df, registry(spark))
    got = {r["payload_id"]: r for r in readings.collect()}
    assert sorted(got) == [1, 2, 6]
    assert (got[1]["cars"], got[1]["motorcycles"], got[1]["buses"], got[1]["trucks"], got[1]["total"]) == (14, 1, 2, 0, 17)
    assert got[1]["avg_speed_kmh"] == 54.7 and got[1]["registered"] and got[1]["latitude"] == 47.0
    assert got[1]["timestamp"] == dt.datetime(2026, 2, 3, 5, 53)
    assert got[2]["timestamp"] == dt.datetime(2026, 2, 3, 5, 0) and not got[2]["registered"]
    assert got[2]["latitude"] == 0.0 and got[2]["incident_flag"] is False
    assert got[6]["timestamp"] == T0 and got[6]["total"] == 0
    reasons = {r["payload_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {3: "invalid_json", 4: "missing_camera_id", 5: "bad_value", 7: "missing_camera_id"}


def test_sensor_messages(spark):
    msgs = [
        (1, "mqtt", None, json.dumps({"sensor_id": "SEN-1", "ts": 1770100000000, "speed": "63.5", "occupancy": 0.29,
                                      "flow": 866.9, "headway": 3.2})),
        (2, "mqtt", None, json.dumps({"sensor_id": "SEN-1", "ts": 0, "speed": 999.0, "occupancy": 5.0, "flow": 99999})),
        (3, "poll", "SEN-2", json.dumps({"timestamp": "2026-02-03T03:00:30Z", "speed": 9.0, "occupancy": 0.5, "flow": 10})),
        (4, "poll", "SEN-2", ""),
        (5, "mqtt", None, '{"sensor_id": "SEN-1", "ts": 17'),
        (6, "mqtt", None, json.dumps({"ts": 1770100000000})),
    ]
    df = spark.createDataFrame([(i, c, p, T0, b) for i, c, p, b in msgs],
                               "msg_id long, channel string, polled_sensor_id string, received_at timestamp, payload string")
    readings, dropped = parse_sensor_messages(df, registry(spark))
    got = {r["msg_id"]: r for r in readings.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["flow_veh_per_hr"] == 866 and got[1]["speed_kmh"] == 63.5 and got[1]["quality_flag"] == 1
    assert abs(got[1]["occupancy_pct"] - 29.0) < 1e-9 and got[1]["speed_level"] == "light"
    assert got[1]["road_segment"] == "Oak Street" and got[1]["sensor_type"] == "inductive_loop"
    assert got[2]["timestamp"] == T0 and got[2]["quality_flag"] == 0
    assert got[3]["sensor_id"] == "SEN-2" and got[3]["headway_sec"] is None and got[3]["speed_level"] == "gridlock"
    assert got[3]["road_segment"] == "unknown" and got[3]["latitude"] == 0.0
    assert {r["msg_id"]: r["reason"] for r in dropped.collect()} == {4: "empty_body", 5: "invalid_json",
                                                                        6: "missing_sensor_id"}


def test_flow_responses(spark):
    body = {"results": [
        {"location": {"shape": {"links": [{"length": 411.7, "points": [{"lat": 47.0, "lng": 8.0}, {"lat": 47.0, "lng": 8.01}]}]}},
         "currentFlow": {"freeFlow": 54.8, "jamFactor": 5.756}},
        {"location": {"id": "SEG-1", "shape": {"links": [{"points": [{"lat": 47.0, "lng": 8.0}]}]}}, "currentFlow": {"speed": 20}},
        {"location": {"id": "SEG-2", "shape": {"links": []}}, "currentFlow": {"speed": 20}},
        {"location": {"id": "SEG-3", "shape": {"links": [{"length": 500, "points": [
            {"lat": 47.0, "lng": 8.0}, {"lat": 47.1, "lng": 8.0}, {"lat": 47.2, "lng": 8.1}]}]}},
         "currentFlow": {"speed": 30.0, "freeFlow": 60.0, "confidence": 0.7}},
    ]}
    df = spark.createDataFrame([(1, "A", T0, 0.0, 0.0, 1.0, 1.0, json.dumps(body)), (2, "A", T0, 0.0, 0.0, 1.0, 1.0, "{oops")],
                               "response_id long, area_id string, fetched_at timestamp, lat_min double, lon_min double, "
                               "lat_max double, lon_max double, body string")
    rows, bad = parse_flow_responses(df)
    got = {r["position"]: r for r in rows.collect()}
    assert sorted(got) == [0, 1]
    assert got[0]["segment_id"] == "seg_0" and got[0]["travel_time_sec"] == 9999.0 and got[0]["jam_factor"] == 5.76
    assert got[0]["speed_ratio"] == 0.0 and got[0]["confidence"] == 1.0
    s3 = got[1]
    assert s3["segment_id"] == "SEG-3" and (s3["end_lat"], s3["end_lon"]) == (47.2, 8.1)
    assert s3["travel_time_sec"] == 60.0 and s3["speed_ratio"] == 0.5 and s3["delay_sec"] == 30.0
    assert [r["response_id"] for r in bad.collect()] == [2]


def test_weather_current_and_forecast(spark):
    body = {"latitude": 47.0, "longitude": 8.0, "utc_offset_seconds": 3600,
            "current": {"time": "2026-02-06T20:00", "precipitation": 6.0, "visibility": 150.0, "weather_code": 95},
            "hourly": {"time": ["2026-02-06T20:00", "2026-02-06T21:00", "2026-02-06T22:00"],
                       "temperature_2m": [1.0, None], "visibility": [100.0, 200.0, 300.0]}}
    df = spark.createDataFrame([(1, "ZN-1", T0, json.dumps(body)), (2, "ZN-2", T0, json.dumps({"latitude": 1.0})),
                                (3, "ZN-2", T0, "{bad")],
                               "response_id long, zone_id string, fetched_at timestamp, body string")
    readings, rejects = parse_weather_current(df, registry(spark))
    r = readings.first()
    assert r["timestamp"] == dt.datetime(2026, 2, 6, 19, 0) and r["latitude"] == 47.2
    assert r["temperature_c"] == 20.0 and r["visibility_km"] == 0.15 and r["weather_desc"] == "thunderstorm"
    assert r["traffic_impact"] == 0.85
    assert {x["response_id"]: x["reason"] for x in rejects.collect()} == {2: "missing_current", 3: "invalid_json"}
    fc = parse_weather_forecast(df, hours=2).orderBy("hour_index").collect()
    assert [x["hour_index"] for x in fc] == [0, 1]
    assert [x["temperature_c"] for x in fc] == [1.0, 20.0] and fc[1]["visibility_m"] == 200.0
    assert fc[0]["forecast_time"] == dt.datetime(2026, 2, 6, 19, 0)


def test_camera_files_first_row_wins(spark):
    rows = [(2, "C", T0, "cam_0001.csv", 5, None, 1.0), (1, "C", T0, "cam_0001.csv", None, 7, 2.0),
            (3, "C", T0 + dt.timedelta(minutes=1), "vehicle_counts.csv", None, 9, 3.0)]
    df = spark.createDataFrame(rows, "seq long, camera_id string, timestamp timestamp, source_file string, "
                                     "total long, total_vehicles long, avg_speed_kmh double")
    got = sorted(load_camera_files(df).collect(), key=lambda r: r["seq"])
    assert [(r["seq"], r["total_vehicles"]) for r in got] == [(1, 7), (3, 9)]
