-- uses: feed_records
WITH counted AS (
    SELECT feed, extracted_at, r, count(*) OVER (PARTITION BY feed) AS total FROM feed_records
), fields AS (
    SELECT *, unnest(json_keys(r)) AS field_name, unnest(json_type(r, '$.*')) AS kind FROM counted
)
SELECT feed, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS records, count(*) / max(total) AS record_share,
       min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM fields
GROUP BY ALL
