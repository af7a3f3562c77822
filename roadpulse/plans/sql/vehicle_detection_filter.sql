-- Confident, tracked vehicle boxes (one per detection id) with centroid and class name.
SELECT DISTINCT detection_id, camera_id, frame, frame_time, track_id, class_id,
       CASE class_id WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' END AS class_name,
       confidence, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy
FROM detections
WHERE class_id IN (2, 3, 5, 7) AND confidence >= 0.4 AND track_id IS NOT NULL
