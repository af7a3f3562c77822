"""Track linking: persistent ids for untracked boxes by box overlap across frames.

Boxes of one camera frame are matched to boxes of that camera's next frame
holding boxes. Candidates come from an equi-join on (camera, next frame,
centroid grid cell) plus neighbouring cells, so only nearby boxes are paired.
A pair links when each box is the other's best overlap (IoU) and the overlap
reaches ``min_iou``. Chains of links then get the id of their first box by
pointer jumping: each round replaces a pointer by its target's pointer, so a
chain of length n resolves in about log2(n) joins, with lineage cut each round.

There is no motion model: a box hidden for one frame starts a new id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.tracks import is_vehicle
from roadpulse.session import cut_lineage


def _iou(a: str, b: str):
    ix = F.greatest(F.lit(0.0), F.least(F.col(f"{a}x2"), F.col(f"{b}x2")) - F.greatest(F.col(f"{a}x1"), F.col(f"{b}x1")))
    iy = F.greatest(F.lit(0.0), F.least(F.col(f"{a}y2"), F.col(f"{b}y2")) - F.greatest(F.col(f"{a}y1"), F.col(f"{b}y1")))
    inter = ix * iy
    area_a = (F.col(f"{a}x2") - F.col(f"{a}x1")) * (F.col(f"{a}y2") - F.col(f"{a}y1"))
    area_b = (F.col(f"{b}x2") - F.col(f"{b}x1")) * (F.col(f"{b}y2") - F.col(f"{b}y1"))
    return F.try_divide(inter, area_a + area_b - inter)


# Frames per chunk when looking up each frame's successor.
FRAME_CHUNK = 10_000


def link_tracks(detections: DataFrame, min_iou: float = 0.3, min_confidence: float = 0.40,
                cell_px: float = 256.0, max_rounds: int = 64) -> DataFrame:
    """Untracked vehicle boxes with a linked ``track_id`` (the first box's detection id)."""
    boxes = (detections.where(is_vehicle(min_confidence) & F.col("track_id").isNull())
             .dropDuplicates(["detection_id"])
             .select("detection_id", "camera_id", "frame", "frame_time", "confidence",
                     "x1", "y1", "x2", "y2"))
    # Overlapping boxes have centres closer than the larger box's width (and
    # height), so with cells at least as large as the largest box every
    # overlapping pair sits in the same or a neighbouring cell.
    largest = boxes.agg(F.max(F.greatest(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))).first()[0]
    cell = max(cell_px, float(largest or 0.0) + 1.0)
    boxes = boxes.withColumns({
        "_gx": F.floor((F.col("x1") + F.col("x2")) / 2 / cell),
        "_gy": F.floor((F.col("y1") + F.col("y2")) / 2 / cell),
    })
    # Next frame with boxes per camera: a lead within chunks of frame numbers,
    # the chunk's last frame taking the first frame of the camera's next chunk,
    # so one busy camera's frames are spread over many tasks.
    frames = boxes.select("camera_id", "frame").distinct().withColumn(
        "_fc", F.floor(F.col("frame") / FRAME_CHUNK))
    firsts = frames.groupBy("camera_id", "_fc").agg(F.min("frame").alias("_first"))
    firsts = firsts.withColumn("_carry", F.lead("_first").over(Window.partitionBy("camera_id").orderBy("_fc")))
    nxt = frames.withColumn("next_frame", F.lead("frame").over(Window.partitionBy("camera_id", "_fc").orderBy("frame")))
    nxt = nxt.join(firsts.select("camera_id", "_fc", "_carry"), ["camera_id", "_fc"]).select(
        "camera_id", "frame", F.coalesce(F.col("next_frame"), F.col("_carry")).alias("next_frame"))
    nxt = nxt.where(F.col("next_frame").isNotNull())

    a = boxes.join(nxt, ["camera_id", "frame"]).select(
        "camera_id", "next_frame", F.col("detection_id").alias("a_id"),
        F.col("confidence").alias("a_conf"), F.col("x1").alias("ax1"), F.col("y1").alias("ay1"),
        F.col("x2").alias("ax2"), F.col("y2").alias("ay2"), "_gx", "_gy")
    a = a.withColumn("_dx", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(
        "_dy", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    a = a.withColumns({"_gx": F.col("_gx") + F.col("_dx"), "_gy": F.col("_gy") + F.col("_dy")}).drop("_dx", "_dy")
    b = boxes.select(
        "camera_id", F.col("frame").alias("next_frame"), F.col("detection_id").alias("b_id"),
        F.col("confidence").alias("b_conf"), F.col("x1").alias("bx1"), F.col("y1").alias("by1"),
        F.col("x2").alias("bx2"), F.col("y2").alias("by2"), "_gx", "_gy")
    pairs = a.join(b, ["camera_id", "next_frame", "_gx", "_gy"]).withColumn("iou", _iou("a", "b"))
    pairs = pairs.where(F.col("iou") >= min_iou).select("a_id", "b_id", "iou", "a_conf", "b_conf")
    best_for_a = Window.partitionBy("a_id").orderBy(F.col("iou").desc(), F.col("b_conf").desc(), "b_id")
    best_for_b = Window.partitionBy("b_id").orderBy(F.col("iou").desc(), F.col("a_conf").desc(), "a_id")
    links = (pairs.withColumn("_ra", F.row_number().over(best_for_a))
             .withColumn("_rb", F.row_number().over(best_for_b))
             .where((F.col("_ra") == 1) & (F.col("_rb") == 1))
             .select(F.col("b_id").alias("detection_id"), F.col("a_id").alias("ptr")))

    ptr = boxes.select("detection_id").join(links, "detection_id", "left").withColumn(
        "ptr", F.coalesce(F.col("ptr"), F.col("detection_id")))
    ptr = cut_lineage(ptr, "track_links")
    for _ in range(max_rounds):
        hop = ptr.select(F.col("detection_id").alias("ptr"), F.col("ptr").alias("_next"))
        step = ptr.join(hop, "ptr", "left").select(
            "detection_id", F.coalesce(F.col("_next"), F.col("ptr")).alias("ptr"),
            (F.col("_next").isNotNull() & (F.col("_next") != F.col("ptr"))).alias("_moved"))
        step = cut_lineage(step, "track_links")
        moved = step.where(F.col("_moved")).limit(1).count()
        ptr = step.drop("_moved")
        if moved == 0:
            break
    else:
        raise RuntimeError("track linking did not converge within the round limit")
    out = boxes.join(ptr, "detection_id")
    return out.select("detection_id", "camera_id", "frame", "frame_time",
                      F.col("ptr").alias("track_id"))
