SELECT station_id, extracted_at AS silent_since,
       lead(extracted_at) OVER (PARTITION BY station_id ORDER BY extracted_at) AS back_at,
       (epoch_us(back_at) - epoch_us(extracted_at)) / 1e6 AS silent_seconds
FROM station_status
QUALIFY silent_seconds > 900
