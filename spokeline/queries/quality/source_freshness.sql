WITH times AS (
    SELECT 'station_status' AS source_name, extracted_at AS seen_at FROM station_status
    UNION SELECT 'stations_scd', last_extracted_at FROM stations_scd
), asked AS (
    SELECT run_id, unnest(['station_status', 'stations_scd']) AS source_name, run_at
    FROM refresh_runs
)
SELECT run_id, asked.source_name, run_at, seen_at AS newest_at,
       (epoch_us(run_at) - epoch_us(seen_at)) / 1e6 AS age_seconds,
       CASE WHEN seen_at IS NULL THEN 'no_data'
            WHEN asked.source_name = 'stations_scd' THEN if(age_seconds > 86400, 'warn', 'pass')
            WHEN age_seconds > 1800 THEN 'error'
            ELSE if(age_seconds > 900, 'warn', 'pass') END AS status
FROM asked ASOF LEFT JOIN times ON asked.source_name = times.source_name AND run_at >= seen_at
