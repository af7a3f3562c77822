-- Vehicle counts by class and mean confidence for every camera frame, zeros for frames without vehicles.
WITH d AS (SELECT DISTINCT * FROM detections),
frames AS (SELECT camera_id, frame, min(frame_time) AS frame_time FROM d GROUP BY 1, 2),
v AS (SELECT * FROM d WHERE class_id IN (2, 3, 5, 7) AND confidence >= 0.4),
c AS (
  SELECT camera_id, frame,
         count(*) FILTER (WHERE class_id = 2) AS cars, count(*) FILTER (WHERE class_id = 3) AS motorcycles,
         count(*) FILTER (WHERE class_id = 5) AS buses, count(*) FILTER (WHERE class_id = 7) AS trucks,
         avg(confidence) AS conf
  FROM v GROUP BY 1, 2
)
SELECT f.camera_id, f.frame, f.frame_time,
       coalesce(cars, 0) AS cars, coalesce(motorcycles, 0) AS motorcycles, coalesce(buses, 0) AS buses,
       coalesce(trucks, 0) AS trucks,
       coalesce(cars, 0) + coalesce(motorcycles, 0) + coalesce(buses, 0) + coalesce(trucks, 0) AS total,
       coalesce(round_even(round(conf * 1000, 6), 0) / 1000, 0) AS mean_confidence
FROM frames f LEFT JOIN c USING (camera_id, frame)
