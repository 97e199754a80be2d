-- uses: located_versions located_points
SELECT station_id, valid_from, current_validity,
       ifnull(fsum(population), 0) AS population_500m, count(population) AS pop_point_count_500m
FROM (FROM located_versions QUALIFY id = max(id) OVER (PARTITION BY station_id, valid_from)) v
LEFT JOIN located_points p ON (v.x - p.x) ^ 2 + (v.y - p.y) ^ 2 <= 500 ^ 2
GROUP BY ALL
