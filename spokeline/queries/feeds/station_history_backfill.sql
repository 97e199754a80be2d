-- uses: information_records
WITH starts AS (
    FROM information_records WHERE wins
    QUALIFY [station_code, name, capacity::TEXT, lat::TEXT, lon::TEXT] IS DISTINCT FROM
        lag([station_code, name, capacity::TEXT, lat::TEXT, lon::TEXT])
            OVER (PARTITION BY station_id ORDER BY extracted_at)
), versions AS (
    SELECT station_id, station_code, name, capacity, lon, lat, rental_methods,
           station_opening_hours, extracted_at AS valid_from,
           lead(extracted_at) OVER (PARTITION BY station_id ORDER BY extracted_at) AS valid_to
    FROM starts
)
SELECT v.*, valid_to IS NULL AS current_validity,
       max(r.extracted_at) AS last_extracted_at, count(*) AS polls
FROM versions v JOIN information_records r
  ON r.wins AND r.station_id = v.station_id
 AND r.extracted_at >= valid_from AND r.extracted_at < coalesce(valid_to, 'infinity')
GROUP BY ALL
