-- uses: snapshots
WITH offers AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, extracted_at) + to_minutes(unnest(range(0, 35, 5)))
                  AS slot_at
    FROM snapshots
)
SELECT station_id, slot_at, extracted_at AS source_extracted_at,
       num_bikes_available, num_docks_available,
       slot_at >= extracted_at + INTERVAL 5 MINUTE AS is_filled
FROM offers
WHERE slot_at >= extracted_at
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY station_id, slot_at)
