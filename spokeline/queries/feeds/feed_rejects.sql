-- uses: feed_documents feed_records
SELECT feed, doc_id, record_index, extracted_at, station_id, reason
FROM feed_records WHERE reason IS NOT NULL
UNION ALL
SELECT feed, doc_id, -1, extracted_at, NULL, 'bad_document' FROM feed_documents WHERE NOT usable
