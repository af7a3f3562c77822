-- Tracks visible in each camera frame and tracks first seen at or before it.
WITH v AS (
  SELECT DISTINCT detection_id, camera_id, frame, track_id
  FROM detections
  WHERE class_id IN (2, 3, 5, 7) AND confidence >= 0.4 AND track_id IS NOT NULL
), frames AS (
  SELECT camera_id, frame, count(DISTINCT track_id) AS active_tracks FROM v GROUP BY 1, 2
), firsts AS (
  SELECT camera_id, min(frame) AS frame FROM v GROUP BY camera_id, track_id
)
SELECT f.camera_id, f.frame, f.active_tracks,
       (SELECT count(*) FROM firsts x WHERE x.camera_id = f.camera_id AND x.frame <= f.frame) AS cumulative_tracks
FROM frames f
