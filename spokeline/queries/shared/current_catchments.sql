-- uses: current_sites located_points
SELECT station_id, point_id, population
FROM current_sites s JOIN located_points p ON (s.x - p.x) ^ 2 + (s.y - p.y) ^ 2 <= 500 ^ 2
