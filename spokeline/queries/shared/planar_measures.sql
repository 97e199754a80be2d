-- uses: planar_edges
WITH rings AS (
    SELECT layer, id, abs(sum(twice)) / 2 * if(ring_number = 1, 1, -1) AS area,
           o.x + sum(twice * (a.x + b.x - 2 * o.x)) / sum(twice) / 3 AS x,
           o.y + sum(twice * (a.y + b.y - 2 * o.y)) / sum(twice) / 3 AS y
    FROM (SELECT *, (a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y) AS twice FROM planar_edges)
    GROUP BY layer, id, part, ring_number, o
)
SELECT layer, id, sum(area) AS area, sum(area * x) / sum(area) AS x, sum(area * y) / sum(area) AS y
FROM rings
GROUP BY layer, id
