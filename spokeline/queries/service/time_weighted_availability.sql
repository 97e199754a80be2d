-- uses: rated_snapshots
WITH spans AS (
    SELECT *, least(extracted_at + INTERVAL 15 MINUTE,
                    lead(extracted_at) OVER (PARTITION BY station_id ORDER BY extracted_at)) AS until
    FROM rated_snapshots
), hours AS (
    SELECT *, unnest([hour_slot, hour_slot + INTERVAL 1 HOUR]) AS slot FROM spans
), pieces AS (
    SELECT *, epoch_us(least(until, slot + INTERVAL 1 HOUR)) - epoch_us(greatest(extracted_at, slot))
                  AS held
    FROM hours
)
SELECT station_id, slot AS hour_slot, sum(held) / 1e6 AS covered_seconds,
       sum(if(lacks_bikes, held, 0)) / 1e6 AS critical_seconds,
       sum(held * bikes) / sum(held) AS mean_bikes
FROM pieces
WHERE held > 0 AND bikes IS NOT NULL
GROUP BY 1, 2
