-- Speed per tracked sighting: pixels moved per frame since the previous sighting, 8 px/m, 25 fps, capped at 120.
WITH v AS (
  SELECT DISTINCT detection_id, camera_id, frame, track_id, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy
  FROM detections
  WHERE class_id IN (2, 3, 5, 7) AND confidence >= 0.4 AND track_id IS NOT NULL
), s AS (
  SELECT *, lag(cx) OVER w AS pcx, lag(cy) OVER w AS pcy, lag(frame) OVER w AS pf
  FROM v WINDOW w AS (PARTITION BY camera_id, track_id ORDER BY frame, detection_id)
)
SELECT detection_id, camera_id, track_id, frame,
       CASE WHEN pf IS NULL OR frame = pf THEN NULL
            ELSE least(sqrt((cx - pcx) ^ 2 + (cy - pcy) ^ 2) / (frame - pf) / 8 * 25 * 3.6, 120) END AS speed_kmh
FROM s
