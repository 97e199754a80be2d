-- uses: rated_snapshots
WITH changes AS (
    FROM rated_snapshots
    WHERE bikes IS NOT NULL AND capacity IS NOT NULL
    QUALIFY lacks_bikes <> lag(lacks_bikes, 1, false)
        OVER (PARTITION BY station_id ORDER BY extracted_at)
)
SELECT station_id, extracted_at, if(lacks_bikes, 'raised', 'cleared') AS alert,
       num_bikes_available, capacity,
       max(extracted_at) FILTER (lacks_bikes) OVER (PARTITION BY station_id ORDER BY extracted_at)
           AS raised_at
FROM changes
