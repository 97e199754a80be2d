WITH steps AS (
    SELECT *, epoch_us(extracted_at) - lag(epoch_us(extracted_at))
                  OVER (PARTITION BY station_id ORDER BY extracted_at) AS silence
    FROM station_status
), numbered AS (
    SELECT *, count(*) FILTER (silence > 900e6)
                  OVER (PARTITION BY station_id ORDER BY extracted_at) AS session_number
    FROM steps
)
SELECT station_id, min(extracted_at) AS session_start, max(extracted_at) AS session_end,
       count(*) AS status_rows, count(*) FILTER (is_renting = 0) AS not_renting_rows
FROM numbered
GROUP BY station_id, session_number
