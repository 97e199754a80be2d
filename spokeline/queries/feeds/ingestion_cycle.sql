-- uses: feed_documents feed_records
WITH polls AS (
    SELECT feed, extracted_at, count(*) AS documents, sum(copies - 1)::BIGINT AS repeated_documents,
           count(*) FILTER (NOT usable) AS bad_documents
    FROM feed_documents
    GROUP BY ALL
)
SELECT polls.*, count(record_index) FILTER (reason IS NULL) AS valid_records,
       count(reason) AS rejected_records,
       count(DISTINCT station_id) FILTER (reason IS NULL) AS stations
FROM polls LEFT JOIN feed_records USING (feed, extracted_at)
GROUP BY ALL
