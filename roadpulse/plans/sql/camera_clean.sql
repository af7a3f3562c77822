-- Cleaned camera readings: first row per (camera, time), clipped counts, speeds and flows filled
-- linearly by row position per camera, whole-input congestion index, level and calendar fields.
WITH first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, "timestamp" ORDER BY seq) AS rn
                 FROM camera_readings) WHERE rn = 1
), base AS (
  SELECT camera_id, "timestamp", seq,
         CASE WHEN cars < 0 THEN 0 ELSE cars END AS cars,
         CASE WHEN motorcycles < 0 THEN 0 ELSE motorcycles END AS motorcycles,
         CASE WHEN buses < 0 THEN 0 ELSE buses END AS buses,
         CASE WHEN trucks < 0 THEN 0 ELSE trucks END AS trucks,
         avg_speed_kmh AS spd,
         CASE WHEN flow_rate_veh_hr < 0 THEN 0 ELSE flow_rate_veh_hr END AS flw,
         active_tracks, incident_flag, incident_count, congestion_index AS ci,
         row_number() OVER (PARTITION BY camera_id ORDER BY "timestamp", seq) AS pos
  FROM first_rows
), w AS (
  SELECT *,
    last_value(spd IGNORE NULLS) OVER fw AS spd_pv,
    last_value(CASE WHEN spd IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS spd_pp,
    first_value(spd IGNORE NULLS) OVER bw AS spd_nv,
    first_value(CASE WHEN spd IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS spd_np,
    last_value(flw IGNORE NULLS) OVER fw AS flw_pv,
    last_value(CASE WHEN flw IS NOT NULL THEN pos END IGNORE NULLS) OVER fw AS flw_pp,
    first_value(flw IGNORE NULLS) OVER bw AS flw_nv,
    first_value(CASE WHEN flw IS NOT NULL THEN pos END IGNORE NULLS) OVER bw AS flw_np
  FROM base
  WINDOW fw AS (PARTITION BY camera_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bw AS (PARTITION BY camera_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT *,
    CASE WHEN spd IS NOT NULL THEN spd WHEN spd_pv IS NULL THEN NULL WHEN spd_nv IS NULL THEN spd_pv
         ELSE (spd_nv - spd_pv) / (spd_np - spd_pp) * (pos - spd_pp) + spd_pv END AS spd_f,
    CASE WHEN flw IS NOT NULL THEN flw WHEN flw_pv IS NULL THEN NULL WHEN flw_nv IS NULL THEN flw_pv
         ELSE (flw_nv - flw_pv) / (flw_np - flw_pp) * (pos - flw_pp) + flw_pv END AS flw_f,
    CAST(coalesce(cars, 0) + coalesce(motorcycles, 0) + coalesce(buses, 0) + coalesce(trucks, 0) AS BIGINT)
      AS total_vehicles
  FROM w
), cleaned AS (
  SELECT camera_id, "timestamp", seq, cars, motorcycles, buses, trucks, total_vehicles,
         CASE WHEN spd_f < 5 THEN 5 WHEN spd_f > 80 THEN 80 ELSE spd_f END AS avg_speed_kmh,
         coalesce(CASE WHEN active_tracks < 0 THEN 0 ELSE active_tracks END, total_vehicles) AS active_tracks,
         coalesce(flw_f, 0) AS flow_rate_veh_hr, incident_flag, incident_count,
         CASE WHEN total_vehicles = 0 THEN 0.0
              ELSE (coalesce(buses, 0) + coalesce(trucks, 0)) / total_vehicles END AS heavy_ratio,
         ci
  FROM filled
), m AS (
  SELECT max(avg_speed_kmh) AS s, max(total_vehicles) AS v FROM cleaned
), scored AS (
  SELECT c.*,
    coalesce(ci, round_even(round((0.6 * (CASE WHEN m.s > 0 THEN 1 - c.avg_speed_kmh / m.s
                                         WHEN c.avg_speed_kmh IS NOT NULL THEN 0.0 END)
                             + 0.4 * (CASE WHEN m.v > 0 THEN c.total_vehicles / m.v ELSE 0.0 END)) * 1e4, 6), 0) / 1e4)
      AS congestion_index
  FROM cleaned c CROSS JOIN m
)
SELECT camera_id, "timestamp", seq, cars, motorcycles, buses, trucks, total_vehicles, avg_speed_kmh, active_tracks,
       flow_rate_veh_hr, incident_flag, incident_count, heavy_ratio, congestion_index,
       CASE WHEN congestion_index >= 0 AND congestion_index <= 0.3 THEN 'low'
            WHEN congestion_index > 0.3 AND congestion_index <= 0.6 THEN 'medium'
            WHEN congestion_index > 0.6 AND congestion_index <= 1 THEN 'high' END AS congestion_level,
       hour("timestamp") AS hour, isodow("timestamp") - 1 AS day_of_week,
       CASE WHEN hour("timestamp") BETWEEN 8 AND 10 OR hour("timestamp") BETWEEN 17 AND 19 THEN 1 ELSE 0 END AS is_peak
FROM scored
