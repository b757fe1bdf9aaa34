"""Reference SQL (DuckDB) for the neighbourhood jobs."""

from threadweave.plans.batch_sql import GRAPH_CTE

CENTERS_CTE = """,
centers AS (SELECT DISTINCT user_name AS center FROM view_requests
            WHERE route = 'graph' AND user_name IS NOT NULL AND user_name <> ''),
walks AS (
  SELECT c.center, e1.user2 AS hop1, e2.user2 AS hop2, e2.weight
  FROM centers c JOIN sym e1 ON e1.user1 = c.center JOIN sym e2 ON e2.user1 = e1.user2
),
nodes AS (
  SELECT center, name, min(depth) AS depth FROM (
    SELECT center, center AS name, 0 AS depth FROM centers
    UNION ALL SELECT center, hop1, 1 FROM walks
    UNION ALL SELECT center, hop2, 2 FROM walks) GROUP BY 1, 2
),
indexed AS (
  SELECT center, name, depth,
         row_number() OVER (PARTITION BY center ORDER BY depth, name) - 1 AS node_index
  FROM nodes
),
links AS (
  SELECT DISTINCT n1.center, e.user1, e.user2, e.weight
  FROM sym e JOIN indexed n1 ON n1.name = e.user1 JOIN indexed n2
    ON n2.center = n1.center AND n2.name = e.user2
  WHERE e.user1 < e.user2 AND (n1.depth <= 1 OR n2.depth <= 1)
)"""

TWO_HOP_PATHS_SQL = "WITH " + GRAPH_CTE + """
SELECT c.center, e1.user2 AS hop1, e2.user2 AS hop2, e2.weight
FROM (SELECT DISTINCT user_name AS center FROM view_requests
      WHERE route = 'graph' AND user_name IS NOT NULL) c
JOIN sym e1 ON e1.user1 = c.center JOIN sym e2 ON e2.user1 = e1.user2"""

EGO_NODES_SQL = "WITH " + GRAPH_CTE + CENTERS_CTE + """
SELECT center, name, depth, node_index FROM indexed"""

EGO_LINKS_SQL = "WITH " + GRAPH_CTE + CENTERS_CTE + """
SELECT center, user1, user2, weight FROM links"""

EGO_GRAPH_JSON_SQL = "WITH " + GRAPH_CTE + CENTERS_CTE + """,
ends AS (
  SELECT l.center, least(a.node_index, b.node_index) AS source,
         greatest(a.node_index, b.node_index) AS target, l.weight AS value
  FROM links l JOIN indexed a ON a.center = l.center AND a.name = l.user1
  JOIN indexed b ON b.center = l.center AND b.name = l.user2
),
ndoc AS (SELECT center, to_json(list({'name': name, 'group': depth} ORDER BY node_index)) AS nodes
         FROM indexed GROUP BY 1),
ldoc AS (SELECT center, to_json(list({'source': source, 'target': target, 'value': value}
                                      ORDER BY source, target)) AS links
         FROM ends GROUP BY 1)
SELECT n.center, '{"nodes":' || n.nodes || ',"links":' || coalesce(l.links, '[]') || '}' AS json
FROM ndoc n LEFT JOIN ldoc l USING (center)"""

EGO_REACH_K_HOPS_SQL = "WITH RECURSIVE " + GRAPH_CTE + """,
centers AS (SELECT DISTINCT user_name AS center FROM view_requests
            WHERE route = 'graph' AND user_name IS NOT NULL AND user_name <> ''),
bfs(center, "user", depth) AS (
  SELECT center, center, 0 FROM centers
  UNION
  SELECT b.center, s.user2, b.depth + 1 FROM bfs b JOIN sym s ON s.user1 = b."user"
  WHERE b.depth < 4
)
SELECT center, "user", min(depth) AS depth FROM bfs GROUP BY 1, 2"""
