SELECT station_id, id, extracted_at, last_reported_at, COLUMNS('_available$'),
       [is_installed, is_renting, is_returning] IS NOT DISTINCT FROM [1, 1, 1]
           AS is_fully_operational,
       count(*) OVER (PARTITION BY station_id) AS rows_seen
FROM station_status
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY extracted_at DESC, id DESC) = 1
