-- uses: rated_snapshots
SELECT a.station_id, a.extracted_at,
       sum(ifnull(b.bikes, 0))::BIGINT AS neighbor_bikes_available_500m,
       sum(ifnull(b.mechanical_available, 0))::BIGINT AS neighbor_mechanical_available_500m,
       sum(ifnull(b.ebikes_available, 0))::BIGINT AS neighbor_ebikes_available_500m,
       sum(ifnull(b.docks, 0))::BIGINT AS neighbor_docks_available_500m,
       count(*) AS neighbor_station_count_500m
FROM rated_snapshots a JOIN rated_snapshots b USING (extracted_at)
WHERE a.station_id <> b.station_id AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 500 ^ 2
GROUP BY ALL
