-- First landed row per (camera, reading time) by arrival sequence, both file layouts in one schema.
SELECT seq, camera_id, "timestamp", source_file, latitude, longitude, cars, motorcycles, buses, trucks,
       COALESCE(total, total_vehicles) AS total_vehicles, avg_speed_kmh, flow_rate_veh_hr, incident_flag,
       incident_count, confidence, active_tracks, congestion_index
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, "timestamp" ORDER BY seq) AS rn FROM camera_readings)
WHERE rn = 1
