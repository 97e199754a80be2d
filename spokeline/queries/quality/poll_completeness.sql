WITH reporting AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, extracted_at) AS cycle_start, station_id, count(*) AS n
    FROM station_status
    GROUP BY ALL
), cycles AS (
    SELECT unnest(generate_series(min(cycle_start), max(cycle_start), INTERVAL 5 MINUTE))
               AS cycle_start
    FROM reporting
), expected AS (
    SELECT DISTINCT cycle_start, station_id, true AS on_record
    FROM cycles JOIN stations_scd
      ON valid_from <= cycle_start AND cycle_start < coalesce(valid_to, 'infinity')
)
SELECT cycle_start, ifnull(sum(n), 0)::BIGINT AS status_rows, count(n) AS reporting_stations,
       count(on_record) AS expected_stations,
       count(on_record) FILTER (n IS NULL) AS missing_stations,
       count(n) FILTER (on_record IS NULL) AS unexpected_stations
FROM cycles
LEFT JOIN (FROM reporting FULL JOIN expected USING (cycle_start, station_id)) USING (cycle_start)
GROUP BY ALL
