-- uses: feed_records
SELECT doc_id, record_index, station_id, station_code,
       (r ->> 'num_bikes_available')::INT AS num_bikes_available,
       (r ->> 'numBikesAvailable')::INT AS numbikesavailable,
       mechanical AS mechanical_available, ebikes AS ebikes_available,
       (r ->> 'num_docks_available')::INT AS num_docks_available,
       (r ->> 'numDocksAvailable')::INT AS numdocksavailable,
       (r ->> 'is_installed')::INT AS is_installed, (r ->> 'is_renting')::INT AS is_renting,
       (r ->> 'is_returning')::INT AS is_returning, rental_methods,
       to_timestamp((r ->> 'last_reported')::BIGINT) AS last_reported_at,
       last_updated_at, extracted_at
FROM feed_records
WHERE feed = 'status' AND reason IS NULL
