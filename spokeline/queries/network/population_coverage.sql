-- uses: located_points current_sites home_communes
WITH homes AS (
    SELECT *, (SELECT sqrt(min((s.x - p.x) ^ 2 + (s.y - p.y) ^ 2)) FROM current_sites s) AS distance
    FROM located_points p
    WHERE x IS NOT NULL AND population > 0
)
SELECT ifnull(insee, -1) AS commune_code, fsum(h.population) AS population,
       fsum(if(distance <= 500, h.population, 0)) AS covered_population,
       covered_population / fsum(h.population) AS covered_share,
       fsum(distance * h.population) / fsum(h.population) AS mean_distance_m,
       max(distance) AS max_distance_m
FROM homes h LEFT JOIN home_communes USING (lon, lat)
GROUP BY 1
