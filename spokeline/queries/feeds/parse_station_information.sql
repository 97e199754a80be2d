-- uses: information_records
SELECT doc_id, record_index, station_id, station_code, name, lat, lon, capacity,
       to_json(rental_methods)::TEXT AS rental_methods_json, station_opening_hours,
       last_updated_at, extracted_at,
       md5(array_to_string([coalesce(part, 'None') FOR part IN
           [station_id::TEXT, station_code, name, capacity::TEXT, lat::TEXT, lon::TEXT]], '|'))
           AS hash_diff
FROM information_records
