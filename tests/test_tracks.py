"""Track measures on made-up tracks with known answers, and against row-by-row loops."""

from __future__ import annotations

import datetime as dt
from roadpulse.operators.linking import link_tracks

T0 = dt.datetime(2026, 2, 3, 0, 0, 0)
SCHEMA = ("detection_id long, camera_id string, frame long, frame_time timestamp, received_at timestamp, "
          "track_id long, class_id int, confidence double, x1 double, y1 double, x2 double, y2 double")


def boxes(spark, rows):
    """rows: (id, camera, frame, track, class, conf, cx, cy) -> detection rows with 10 px boxes."""
    out = []
    for i, cam, frame, track, cls, conf, cx, cy in rows:
        t = T0 + dt.timedelta(seconds=frame / 25)
        out.append((i, cam, frame, t, t, track, cls, conf, cx - 5, cy - 5, cx + 5, cy + 5))
    return spark.createDataFrame(out, SCHEMA)


def test_linking_follows_overlapping_boxes(spark):
    rows = [(1, "C", 1, None, 2, 0.9, 100.0, 100.0), (2, "C", 2, None, 2, 0.9, 102.0, 100.0),
            (3, "C", 3, None, 2, 0.9, 104.0, 100.0), (4, "C", 1, None, 2, 0.9, 500.0, 500.0),
            (5, "C", 2, None, 2, 0.9, 501.0, 500.0), (6, "C", 3, None, 2, 0.9, 900.0, 100.0)]
    got = {r["detection_id"]: r["track_id"] for r in link_tracks(boxes(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def _iou_py(a, b):
    ix = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    iy = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = ix * iy
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return None if union == 0 else inter / union


def test_track_linking_matches_brute_force(spark):
    """Mutual best overlaps between consecutive frames with boxes, chained to the first box's id."""
    import datetime as dt
    import random

    from roadpulse.operators.linking import FRAME_CHUNK, link_tracks

    rng = random.Random(5)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made up for the test: two cameras, frames on both sides of a chunk edge,
    # small and very large boxes drifting across frames, some tracked or low-confidence.
    frames = [FRAME_CHUNK - 3, FRAME_CHUNK - 1, FRAME_CHUNK, FRAME_CHUNK + 2, 2 * FRAME_CHUNK + 7, 2 * FRAME_CHUNK + 8]
    rows, det_id = [], 0
    for cam in ("cam-a", "cam-b"):
        objs = [(rng.uniform(0, 1500), rng.uniform(0, 800), rng.choice([40.0, 120.0, 900.0])) for _ in range(6)]
        for f in frames:
            for k, (x, y, w) in enumerate(objs):
                if rng.random() < 0.15:
                    continue
                x, y = x + rng.uniform(-30, 30), y + rng.uniform(-20, 20)
                objs[k] = (x, y, w)
                det_id += 1
                track = 99 if rng.random() < 0.1 else None
                conf = rng.choice([0.3, 0.5, 0.7, 0.9])
                rows.append((det_id, cam, f, t0 + dt.timedelta(seconds=f / 25), conf, 2, track,
                             x, y, x + w, y + w * 0.6))
    schema = ("detection_id long, camera_id string, frame long, frame_time timestamp, confidence double, "
              "class_id int, track_id long, x1 double, y1 double, x2 double, y2 double")
    got = {r["detection_id"]: r["track_id"] for r in link_tracks(spark.createDataFrame(rows, schema)).collect()}

    boxes = [r for r in rows if r[6] is None and r[4] >= 0.40]
    by_frame = {}
    for r in boxes:
        by_frame.setdefault((r[1], r[2]), []).append(r)
    parent = {}
    for cam in ("cam-a", "cam-b"):
        fs = sorted(f for c, f in by_frame if c == cam)
        for f, g in zip(fs, fs[1:]):
            pairs = [(a, b, _iou_py(a[7:], b[7:])) for a in by_frame[(cam, f)] for b in by_frame[(cam, g)]]
            pairs = [p for p in pairs if p[2] is not None and p[2] >= 0.3]
            best_a = {a[0]: min((p for p in pairs if p[0][0] == a[0]), key=lambda p: (-p[2], -p[1][4], p[1][0]))
                      for a, _, _ in pairs}
            best_b = {b[0]: min((p for p in pairs if p[1][0] == b[0]), key=lambda p: (-p[2], -p[0][4], p[0][0]))
                      for _, b, _ in pairs}
            for a_id, p in best_a.items():
                if best_b[p[1][0]][0][0] == a_id:
                    parent[p[1][0]] = a_id

    def root(d):
        while d in parent:
            d = parent[d]
        return d

    want = {r[0]: root(r[0]) for r in boxes}
    assert got == want
    assert any(v != k for k, v in want.items())
