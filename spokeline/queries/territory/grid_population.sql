-- uses: cell_centres located_points
SELECT id, c.x AS centroid_x, c.y AS centroid_y,
       ifnull(fsum(population), 0) AS population_totale, count(population) AS point_count
FROM cell_centres c LEFT JOIN located_points p ON (c.x - p.x) ^ 2 + (c.y - p.y) ^ 2 < 500 ^ 2
GROUP BY ALL
