-- uses: information_records information_changes
SELECT extracted_at,
       count(*) FILTER (effect = 'inserted') AS inserted,
       count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'unchanged') AS unchanged,
       count(*) FILTER (effect IS NULL) AS skipped
FROM information_records r LEFT JOIN information_changes USING (station_id, extracted_at)
WHERE r.wins
GROUP BY ALL
