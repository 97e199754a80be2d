-- uses: commune_edges metres
WITH edges AS (
    SELECT insee, part, ring_number, m.x, m.y, p.x - m.x AS ax, p.y - m.y AS ay,
           q.x - m.x AS bx, q.y - m.y AS b_y, ax * b_y - bx * ay AS twice
    FROM commune_edges
    JOIN metres m ON m.lon = o.x AND m.lat = o.y
    JOIN metres p ON p.lon = a.x AND p.lat = a.y
    JOIN metres q ON q.lon = b.x AND q.lat = b.y
), rings AS (
    SELECT insee, abs(sum(twice)) / 2 * if(ring_number = 1, 1, -1) AS area,
           sum(sqrt((bx - ax) ^ 2 + (b_y - ay) ^ 2)) AS around,
           x + sum(twice * (ax + bx)) / sum(twice) / 3 AS cx,
           y + sum(twice * (ay + b_y)) / sum(twice) / 3 AS cy
    FROM edges
    GROUP BY insee, part, ring_number, x, y
)
SELECT insee, nomcom, numdep, sum(area) AS area_m2, sum(around) AS perimeter_m,
       sum(area * cx) / area_m2 AS centroid_x, sum(area * cy) / area_m2 AS centroid_y,
       CASE WHEN st_areasha > 0 THEN area_m2 / st_areasha END AS area_ratio
FROM communes LEFT JOIN rings USING (insee)
GROUP BY insee, nomcom, numdep, st_areasha
