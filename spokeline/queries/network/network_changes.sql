-- uses: version_steps
WITH days AS (
    SELECT (valid_from AT TIME ZONE 'Europe/Paris')::DATE AS day_date,
           count(*) - count(earlier.id) AS additions,
           count(earlier.id) FILTER ((earlier.lat, earlier.lon) IS DISTINCT FROM (lat, lon))
               AS relocations,
           count(earlier.id) FILTER (earlier.name IS DISTINCT FROM name) AS renames,
           count(earlier.id) FILTER (earlier.capacity IS DISTINCT FROM capacity) AS capacity_changes,
           (sum(ifnull(capacity, 0)) - sum(ifnull(earlier.capacity, 0)))::BIGINT AS dock_change
    FROM version_steps
    GROUP BY ALL
)
SELECT *, (sum(additions) OVER (ORDER BY day_date))::BIGINT AS stations_total,
          (sum(dock_change) OVER (ORDER BY day_date))::BIGINT AS docks_total
FROM days
