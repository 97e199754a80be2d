SELECT grain, key_text, count(*) AS row_count
FROM (
    SELECT 'status_snapshot', station_id || '|' || epoch_us(extracted_at) FROM station_status
    UNION ALL SELECT 'station_version', station_id || '|' || epoch_us(valid_from) FROM stations_scd
    UNION ALL SELECT 'current_station', station_id::TEXT FROM stations_scd WHERE current_validity
    UNION ALL SELECT 'commune_name', nomcom FROM communes
    UNION ALL SELECT 'population_name', nomcom FROM commune_population
) AS all_keys(grain, key_text)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
