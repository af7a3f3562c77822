-- Latest load of each planned event with defaults and attendance-based sizing.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY event_id) AS loads
  FROM planned_events
), l AS (SELECT *, coalesce(expected_attendance, 1000) AS att FROM ranked WHERE rn = 1)
SELECT event_id, loaded_at, loads, coalesce(event_type, 'event') AS event_type, title,
       coalesce(venue_name, '') AS venue_name, latitude, longitude, start_time, end_time,
       att AS expected_attendance,
       coalesce(radius_impact_km, radius_km,
                CASE WHEN att >= 100000 THEN 5.0 WHEN att >= 50000 THEN 3.0 WHEN att >= 10000 THEN 2.0 ELSE 1.0 END) AS radius_km,
       coalesce(severity, CASE WHEN att >= 50000 THEN 'high' WHEN att >= 5000 THEN 'medium' ELSE 'low' END) AS severity,
       coalesce(end_time >= start_time, false) AS valid
FROM l
