-- uses: feed_records
SELECT doc_id, record_index, station_id, station_code, r ->> 'name' AS name,
       (r ->> 'lat')::DOUBLE AS lat, (r ->> 'lon')::DOUBLE AS lon,
       (r ->> 'capacity')::INT AS capacity, rental_methods,
       r ->> 'station_opening_hours' AS station_opening_hours, last_updated_at, extracted_at,
       row_number() OVER (PARTITION BY station_id, extracted_at
                          ORDER BY doc_id DESC, record_index DESC) = 1 AS wins,
       extracted_at <= (SELECT coalesce(max(last_extracted_at), '-infinity') FROM stations_scd v
                        WHERE v.station_id = feed_records.station_id) AS is_replay
FROM feed_records
WHERE feed = 'information' AND reason IS NULL
