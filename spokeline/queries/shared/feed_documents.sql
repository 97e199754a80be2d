WITH landed AS (
    SELECT feed, doc_id, extracted_at, payload, count(*) AS copies
    FROM (SELECT 'information' AS feed, * FROM information_polls
          UNION ALL SELECT 'status', * FROM status_polls)
    GROUP BY ALL
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM landed
)
SELECT *, coalesce(json_type(body, '$.lastUpdatedOther') IN ('BIGINT', 'UBIGINT')
                   AND json_type(body, '$.data.stations') = 'ARRAY', false) AS usable
FROM parsed
