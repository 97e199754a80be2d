-- uses: snapshots reading_versions located_versions
SELECT s.*, v.valid_from, v.name, v.capacity, v.lon, v.lat, v.x, v.y,
       coalesce(bikes * 10 < v.capacity, false) AS lacks_bikes,
       coalesce(docks * 10 < v.capacity, false) AS lacks_docks
FROM snapshots s JOIN reading_versions r USING (id)
LEFT JOIN located_versions v ON v.id = r.version_id
