WITH runs AS (
    SELECT run_id, run_at,
           time_bucket(INTERVAL 5 MINUTE, run_at) - to_minutes(if(minute(run_at) % 5 = 0, 5, 0))
               AS cycle_start
    FROM refresh_runs
)
SELECT runs.*, count(id) AS status_rows, count(DISTINCT station_id) AS stations,
       count(id) > 0 AS is_ready
FROM runs LEFT JOIN station_status
  ON extracted_at >= cycle_start AND extracted_at < cycle_start + INTERVAL 5 MINUTE
GROUP BY ALL
