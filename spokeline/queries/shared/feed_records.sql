-- uses: feed_documents
WITH listed AS (
    SELECT *, json_extract(body, '$.data.stations[*]') AS records FROM feed_documents WHERE usable
), records AS (
    SELECT feed, doc_id, extracted_at,
           to_timestamp((body ->> 'lastUpdatedOther')::BIGINT) AS last_updated_at,
           unnest(records) AS r, (generate_subscripts(records, 1) - 1)::INT AS record_index
    FROM listed
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(r ->> 'station_id', '-?[0-9]+')
                THEN try_cast(r ->> 'station_id' AS BIGINT) END AS station_id,
           r ->> 'stationCode' AS station_code,
           json_extract_string(r, '$.rental_methods[*]') AS rental_methods,
           list_any_value(r ->> '$.num_bikes_available_types[*].mechanical')::INT AS mechanical,
           list_any_value(r ->> '$.num_bikes_available_types[*].ebike')::INT AS ebikes
    FROM records
)
SELECT *, CASE WHEN station_id IS NULL THEN 'bad_station_id'
               WHEN feed = 'information' THEN NULL
               WHEN mechanical IS NULL OR ebikes IS NULL THEN 'missing_bike_type'
               WHEN (r ->> 'last_reported') IS NULL THEN 'missing_last_reported' END AS reason
FROM typed
