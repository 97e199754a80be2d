-- uses: rated_snapshots
WITH sides AS (
    SELECT station_id, extracted_at, unnest(['bike', 'dock']) AS shortage,
           unnest([bikes, docks]) AS stock, unnest([lacks_bikes, lacks_docks]) AS critical
    FROM rated_snapshots
), steps AS (
    SELECT *, lag(critical) OVER in_order
              AND epoch_us(extracted_at) - lag(epoch_us(extracted_at)) OVER in_order <= 900e6
              AS goes_on
    FROM sides
    WINDOW in_order AS (PARTITION BY station_id, shortage ORDER BY extracted_at)
), started AS (
    SELECT *, max(extracted_at) FILTER (goes_on IS NOT TRUE)
                  OVER (PARTITION BY station_id, shortage ORDER BY extracted_at) AS started_at
    FROM steps WHERE critical
)
SELECT station_id, shortage, started_at, max(extracted_at) AS ended_at, count(*) AS snapshots,
       min(stock)::INT AS lowest_count,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM started
GROUP BY 1, 2, 3
