-- Of equal payloads of 1,000 bytes or more, all but the last page revisit that one.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
