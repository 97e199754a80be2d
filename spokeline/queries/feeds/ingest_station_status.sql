-- uses: status_records
SELECT * EXCLUDE (doc_id, record_index) FROM status_records
