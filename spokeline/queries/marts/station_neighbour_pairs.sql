-- uses: located_versions
SELECT a.id AS version_id, b.id AS neighbor_version_id,
       a.station_id, b.station_id AS neighbor_station_id,
       greatest(a.valid_from, b.valid_from) AS pair_from, least(a.valid_to, b.valid_to) AS pair_to,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM located_versions a JOIN located_versions b ON a.station_id <> b.station_id
WHERE distance_m <= 500 AND pair_from < coalesce(pair_to, 'infinity')
