-- uses: rated_snapshots home_communes snapshot_calendar
WITH levels AS (
    SELECT station_id, day_type, hour_of_day, lacks_bikes, bikes, ebikes_available,
           unnest(['commune', 'department', 'network']) AS area_level,
           unnest([ifnull(insee, -1), ifnull(numdep, -1), 0]) AS area_code
    FROM rated_snapshots JOIN snapshot_calendar USING (extracted_at)
    LEFT JOIN home_communes USING (lon, lat)
)
SELECT area_level, area_code, day_type, hour_of_day, count(*) AS snapshots,
       count(*) FILTER (lacks_bikes) AS critical_snapshots, count(DISTINCT station_id) AS stations,
       avg(bikes) AS avg_bikes, avg(ebikes_available) AS avg_ebikes
FROM levels
GROUP BY ALL
