-- Tracks with a sighting still for 75 or more consecutive moves under 2 px.
WITH v AS (
  SELECT DISTINCT detection_id, camera_id, frame, frame_time, track_id, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy
  FROM detections
  WHERE class_id IN (2, 3, 5, 7) AND confidence >= 0.4 AND track_id IS NOT NULL
), s AS (
  SELECT *, lag(cx) OVER w AS pcx, lag(cy) OVER w AS pcy, lag(frame) OVER w AS pf
  FROM v WINDOW w AS (PARTITION BY camera_id, track_id ORDER BY frame, detection_id)
), r AS (
  SELECT *, sum(CASE WHEN pf IS NULL OR sqrt((cx - pcx) ^ 2 + (cy - pcy) ^ 2) >= 2 THEN 1 ELSE 0 END)
            OVER (PARTITION BY camera_id, track_id ORDER BY frame, detection_id ROWS UNBOUNDED PRECEDING) AS run
  FROM s
), c AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id, track_id, run ORDER BY frame, detection_id) - 1 AS still
  FROM r
)
SELECT camera_id, track_id,
       min(frame) FILTER (WHERE still >= 75) AS first_incident_frame,
       arg_min(frame_time, frame) FILTER (WHERE still >= 75) AS first_incident_time,
       count(*) FILTER (WHERE still >= 75) AS incident_sightings,
       max(still) AS max_still_count
FROM c
GROUP BY camera_id, track_id
HAVING count(*) FILTER (WHERE still >= 75) > 0
