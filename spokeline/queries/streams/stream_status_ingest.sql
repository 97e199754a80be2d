-- uses: status_records
SELECT doc_id, record_index, station_id, station_code, extracted_at,
       COLUMNS('_available$'), COLUMNS('^is_'), last_reported_at
FROM status_records
