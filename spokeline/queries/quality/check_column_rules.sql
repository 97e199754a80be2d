WITH stations AS (
    SELECT id::TEXT AS row_key,
           COLUMNS(['id', 'station_id', 'current_validity', 'capacity', 'lat', 'lon', 'valid_from',
                    'extracted_at', 'last_updated_at', 'last_extracted_at']) IS NULL
               AS 'stations_scd.\0.not_null',
           current_validity NOT IN (true, false) AS "stations_scd.current_validity.accepted_values",
           lat NOT BETWEEN 48.1 AND 49.2 AS "stations_scd.lat.accepted_range",
           lon NOT BETWEEN 1.4 AND 3.6 AS "stations_scd.lon.accepted_range",
           row_number() OVER (PARTITION BY id) = 2 AND id IS NOT NULL AS "stations_scd.id.unique"
    FROM stations_scd
), readings AS (
    SELECT id::TEXT AS row_key,
           COLUMNS(['station_id', 'num_bikes_available', 'num_docks_available', 'is_installed',
                    'is_renting', 'is_returning', 'last_reported_at', 'extracted_at']) IS NULL
               AS 'station_status.\0.not_null',
           COLUMNS('^is_.*') NOT IN (0, 1) AS 'station_status.\0.accepted_values',
           COLUMNS('.*_available$') < 0 AS 'station_status.\0.non_negative'
    FROM station_status
), outlines AS (
    SELECT insee::TEXT AS row_key, COLUMNS(* EXCLUDE (fusioinsee)) IS NULL AS 'communes.\0.not_null'
    FROM communes
), declared AS (
    SELECT nomcom AS row_key, COLUMNS(*) IS NULL AS 'commune_population.\0.not_null'
    FROM commune_population
), points AS (
    SELECT point_id::TEXT AS row_key,
           COLUMNS(['lat', 'lon']) IS NULL AS 'population_points.\0.not_null'
    FROM population_points
), verdicts AS (
    FROM stations UNION ALL BY NAME FROM readings UNION ALL BY NAME FROM outlines
    UNION ALL BY NAME FROM declared UNION ALL BY NAME FROM points
)
SELECT check_name, row_key
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (row_key)) INTO NAME check_name VALUE is_broken)
WHERE is_broken
