-- One undirected edge per pair of known, distinct nodes joined by a listed link, with great-circle length.
WITH l AS (
  SELECT least(src_node, dst_node) AS node_a, greatest(src_node, dst_node) AS node_b, speed_kph
  FROM road_links
  WHERE src_node IN (SELECT node_id FROM road_nodes) AND dst_node IN (SELECT node_id FROM road_nodes)
    AND src_node <> dst_node
), e AS (
  SELECT node_a, node_b, count(*) AS listings, avg(speed_kph) AS speed_kph FROM l GROUP BY 1, 2
)
SELECT e.node_a, e.node_b, e.listings,
       2 * 6371 * atan2(sqrt(h), sqrt(1 - h)) AS length_km, e.speed_kph
FROM (
  SELECT e.*, sin(radians(b.latitude - a.latitude) / 2) ^ 2
              + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2 AS h
  FROM e JOIN road_nodes a ON a.node_id = e.node_a JOIN road_nodes b ON b.node_id = e.node_b
) e
