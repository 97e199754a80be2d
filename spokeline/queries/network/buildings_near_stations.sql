-- uses: current_sites planar_edges
WITH tested AS (
    SELECT station_id, id, b.x - a.x AS dx, b.y - a.y AS dy,
           least(1, greatest(0, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy))) AS t,
           (a.x + t * dx - x) ^ 2 + (a.y + t * dy - y) ^ 2 <= 500 ^ 2 AS is_close,
           (a.y > y) <> (b.y > y) AND x < a.x + dx * (y - a.y) / dy AS crosses
    FROM current_sites JOIN planar_edges
      ON y BETWEEN least(a.y, b.y) - 500 AND greatest(a.y, b.y) + 500
    WHERE layer = 'buildings'
)
SELECT * EXCLUDE (geometry)
FROM buildings
WHERE building_id IN (
    SELECT id FROM tested GROUP BY station_id, id
    HAVING bool_or(is_close) OR count(*) FILTER (crosses) % 2 = 1
)
