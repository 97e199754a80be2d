-- uses: snapshots
WITH steps AS (
    SELECT *, bikes - lag(bikes) OVER in_order AS change,
           epoch_us(extracted_at) - lag(epoch_us(extracted_at)) OVER in_order AS silence
    FROM snapshots WHERE bikes >= 0
    WINDOW in_order AS (PARTITION BY station_id ORDER BY extracted_at)
)
SELECT station_id, wall_clock::DATE AS day_date, count(*) AS step_count,
       sum(greatest(-change, 0))::BIGINT AS bikes_out, sum(greatest(change, 0))::BIGINT AS bikes_in,
       sum(if(hour(wall_clock) IN (7, 8, 9, 17, 18, 19), greatest(-change, 0), 0))::BIGINT
           AS rush_bikes_out,
       max(abs(change)) AS largest_change
FROM steps
WHERE silence <= 900e6
GROUP BY ALL
