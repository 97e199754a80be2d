-- uses: snapshots
SELECT station_id, wall_clock::DATE AS day_date, count(*) AS snapshots,
       count(DISTINCT last_reported_at) AS distinct_reports,
       count(*) FILTER (age > 1800) AS stale_snapshots, count(*) FILTER (age < 0) AS future_snapshots,
       median(age) AS median_lag_seconds, max(age) AS max_lag_seconds
FROM (SELECT *, (epoch_us(extracted_at) - epoch_us(last_reported_at)) / 1e6 AS age FROM snapshots)
GROUP BY ALL
