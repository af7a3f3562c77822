-- Cameras ranked by incidents in their first-per-time landed readings (null counts add 1 when flagged).
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, "timestamp" ORDER BY seq) AS rn
                 FROM camera_readings) WHERE rn = 1
), per AS (
  SELECT camera_id, count(*) AS readings,
         count(*) FILTER (WHERE incident_count > 0 OR (incident_count IS NULL AND incident_flag)) AS incident_minutes,
         CAST(coalesce(sum(coalesce(incident_count, CASE WHEN incident_flag THEN 1 ELSE 0 END)), 0) AS BIGINT) AS incidents
  FROM first_rows GROUP BY camera_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY incidents DESC, incident_minutes DESC, p.camera_id) AS INTEGER) AS rank,
         p.camera_id, r.node_id, readings, incident_minutes, incidents
  FROM per p LEFT JOIN device_registry r ON r.device_id = p.camera_id
  WHERE incidents > 0
) WHERE rank <= 10
