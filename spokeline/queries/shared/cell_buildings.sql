-- Every grid cell with every building that reaches within 500 m of its centre.
-- uses: cell_centres planar_edges
WITH tested AS (
    SELECT c.id, e.id AS building_id, b.x - a.x AS dx, b.y - a.y AS dy,
           least(1, greatest(0, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy))) AS t,
           (a.x + t * dx - x) ^ 2 + (a.y + t * dy - y) ^ 2 <= 500 ^ 2 AS is_close,
           (a.y > y) <> (b.y > y) AND x < a.x + dx * (y - a.y) / dy AS crosses
    FROM cell_centres c JOIN planar_edges e
      ON y BETWEEN least(a.y, b.y) - 500 AND greatest(a.y, b.y) + 500
    WHERE layer = 'buildings'
)
SELECT id, building_id FROM tested
GROUP BY ALL
HAVING bool_or(is_close) OR count(*) FILTER (crosses) % 2 = 1
