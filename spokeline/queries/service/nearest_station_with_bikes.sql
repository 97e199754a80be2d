-- uses: rated_snapshots
SELECT a.station_id, a.extracted_at, b.station_id AS nearest_station_id,
       b.num_bikes_available AS nearest_bikes, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM (FROM rated_snapshots WHERE bikes = 0) a
LEFT JOIN (FROM rated_snapshots WHERE bikes > 0 AND is_renting = 1) b
  ON a.extracted_at = b.extracted_at AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 500 ^ 2
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.station_id) = 1
