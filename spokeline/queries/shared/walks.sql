-- uses: current_sites
SELECT a.station_id AS origin, b.station_id AS destination
FROM current_sites a JOIN current_sites b
  ON a.station_id <> b.station_id AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 500 ^ 2
