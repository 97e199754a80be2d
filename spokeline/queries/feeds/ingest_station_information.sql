-- uses: information_changes
WITH versions AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS since FROM stations_scd
    UNION ALL BY NAME
    SELECT *, extracted_at AS valid_from, extracted_at AS last_extracted_at,
           extracted_at AS since, true AS current_validity
    FROM information_changes WHERE effect <> 'unchanged'
), ended AS (
    SELECT *, (SELECT min(c.extracted_at) FROM information_changes c
               WHERE v.current_validity AND c.station_id = v.station_id
                 AND c.effect <> 'unchanged' AND c.extracted_at > v.since) AS closed_at
    FROM versions v
)
SELECT station_id, station_code, name, capacity, lon, lat, rental_methods, station_opening_hours,
       valid_from, coalesce(closed_at, v.valid_to) AS valid_to,
       v.current_validity AND closed_at IS NULL AS current_validity, last_updated_at,
       coalesce((SELECT max(c.extracted_at) FROM information_changes c
                 WHERE v.current_validity AND c.station_id = v.station_id
                   AND c.extracted_at < coalesce(v.closed_at, 'infinity')),
                v.last_extracted_at) AS last_extracted_at
FROM ended v
