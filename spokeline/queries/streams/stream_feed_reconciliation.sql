-- uses: feed_records
SELECT time_bucket(INTERVAL 5 MINUTE, extracted_at) AS cycle_start, station_id,
       if(min(feed) = 'status', 'orphan_in_status', 'orphan_in_stations') AS orphan_type,
       min(extracted_at) AS seen_at
FROM feed_records
WHERE station_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT feed) = 1
