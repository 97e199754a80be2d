-- uses: version_steps
SELECT station_id, count(*) AS versions,
       count(*) FILTER (valid_to <= valid_from) AS empty_versions,
       count(*) FILTER (current_validity <> (valid_to IS NULL)) AS flag_mismatches,
       count(*) FILTER (earlier.valid_to < valid_from) AS gaps,
       count(earlier.id) FILTER (coalesce(earlier.valid_to, 'infinity') > valid_from)
           AS overlaps_found,
       count(earlier.id) FILTER (
           (earlier.station_code, earlier.name, earlier.capacity, earlier.lat, earlier.lon)
           IS NOT DISTINCT FROM (station_code, name, capacity, lat, lon)) AS needless_versions,
       empty_versions + flag_mismatches + gaps + overlaps_found + needless_versions = 0 AS is_sound
FROM version_steps
GROUP BY station_id
