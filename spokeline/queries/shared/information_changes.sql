-- What each winning record that is no replay does to the stored history.
-- uses: information_records
WITH steps AS (
    SELECT *, lag([station_code, name, capacity::TEXT, lat::TEXT, lon::TEXT])
                  OVER (PARTITION BY station_id ORDER BY extracted_at) AS earlier
    FROM (FROM information_records WHERE wins AND NOT is_replay
          UNION ALL BY NAME
          SELECT station_id, station_code, name, capacity, lat, lon,
                 '-infinity'::TIMESTAMPTZ AS extracted_at
          FROM stations_scd WHERE current_validity)
)
SELECT *, CASE WHEN earlier IS NULL THEN 'inserted'
               WHEN earlier IS DISTINCT FROM [station_code, name, capacity::TEXT, lat::TEXT, lon::TEXT]
               THEN 'updated' ELSE 'unchanged' END AS effect
FROM steps
WHERE wins
