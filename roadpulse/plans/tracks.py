"""Jobs over the detections feed: vehicle boxes, tracks and derived camera readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import tracks
from roadpulse.operators.linking import link_tracks
from roadpulse.plans.common import load, stage, table_dir
from roadpulse.sources.sinks import append_new


def tracked_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "tracked_vehicles",
                 lambda: tracks.vehicle_detections(load(spark, data_dir, "detections")))


def track_step_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked sighting: speed, still count, incident and crossing flags (a stage)."""
    return stage(spark, data_dir, "track_steps",
                 lambda: tracks.track_steps(tracked_vehicles(spark, data_dir)))


def vehicle_detection_filter(spark: SparkSession, data_dir: str, min_confidence: float = 0.40,
                             tracked: bool = True) -> DataFrame:
    """Confident vehicle boxes with centroid and class name."""
    return tracks.vehicle_detections(load(spark, data_dir, "detections"), min_confidence, tracked)


def track_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of every tracked sighting from centroid movement."""
    return tracks.track_speeds(track_step_rows(spark, data_dir))


def stalled_vehicle_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks standing still long enough to be an incident."""
    return tracks.stalled_vehicles(track_step_rows(spark, data_dir))


def turning_movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per camera and quarter hour by the sides of the picture where they came in and went out."""
    return tracks.turning_movements(tracked_vehicles(spark, data_dir))


def camera_flow_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting-line crossings and hourly flow per camera and minute."""
    return tracks.flow_rate_per_minute(track_step_rows(spark, data_dir))


def active_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks visible per frame and tracks seen so far per camera."""
    return tracks.active_track_counts(tracked_vehicles(spark, data_dir))


def track_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent trail and latest class per track."""
    return tracks.track_trails(tracked_vehicles(spark, data_dir))


def frame_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame vehicle counts by class, including frames without vehicles."""
    return stage(spark, data_dir, "frame_vehicle_counts",
                 lambda: tracks.frame_vehicle_counts(load(spark, data_dir, "detections")))


def camera_readings_from_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full camera readings per frame, appended to the detection-derived readings table."""
    steps = track_step_rows(spark, data_dir)
    out = stage(spark, data_dir, "camera_frame_readings", lambda: tracks.camera_readings_from_frames(
        frame_vehicle_counts(spark, data_dir), steps, tracks.flow_rate_per_minute(steps),
        load(spark, data_dir, "device_registry")))
    append_new(out, table_dir(spark, data_dir, "camera_readings_from_frames"), ["camera_id", "frame"])
    return out


def distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per camera and day."""
    return tracks.distinct_vehicles_approx(tracked_vehicles(spark, data_dir))


def track_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistent ids for untracked vehicle boxes by overlap across frames."""
    return link_tracks(load(spark, data_dir, "detections"))
