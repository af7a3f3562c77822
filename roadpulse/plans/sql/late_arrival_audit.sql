-- Arrival delay per feed and UTC event date (late means more than 120 s).
SELECT feed, event_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 120) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS early_rows,
       max(delay) AS max_delay_sec
FROM (
  SELECT 'detections' AS feed, CAST(frame_time AS DATE) AS event_date,
         (epoch_us(received_at) - epoch_us(frame_time)) / 1e6 AS delay
  FROM detections
  UNION ALL
  SELECT 'camera_readings', CAST("timestamp" AS DATE),
         (epoch_us(received_at) - epoch_us("timestamp")) / 1e6
  FROM camera_readings
)
GROUP BY 1, 2
