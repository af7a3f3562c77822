-- Most requested resolvable origin-destination node pairs.
WITH names AS (
  SELECT lower(place_name) AS name, count(*) AS n, min(node_id) AS node FROM road_nodes GROUP BY 1
), r AS (
  SELECT o.n AS on_, o.node AS onode, d.n AS dn, d.node AS dnode
  FROM route_requests q
  LEFT JOIN names o ON o.name = lower(trim(q.origin))
  LEFT JOIN names d ON d.name = lower(trim(q.destination))
), ok AS (
  SELECT onode AS origin_node, dnode AS destination_node FROM r
  WHERE on_ = 1 AND dn = 1 AND onode <> dnode
), c AS (
  SELECT origin_node, destination_node, count(*) AS requests FROM ok GROUP BY 1, 2
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, origin_node, destination_node) AS INTEGER) AS rank,
         origin_node, destination_node, requests
  FROM c
) WHERE rank <= 20
