-- uses: rated_snapshots home_communes
SELECT station_id, extracted_at, valid_from, name AS station_name, capacity, insee AS commune_code,
       num_bikes_available, num_docks_available,
       if(capacity > 0, round(bikes * 10000 / capacity) / 100, 0) AS availability_rate,
       if(capacity > 0, round(docks * 10000 / capacity) / 100, 0) AS dock_availability_rate,
       lacks_bikes AS is_bike_critical, lacks_docks AS is_dock_critical,
       lacks_bikes OR lacks_docks AS is_critical,
       [is_installed, is_renting, is_returning] IS NOT DISTINCT FROM [1, 1, 1]
           AS is_fully_operational
FROM rated_snapshots LEFT JOIN home_communes USING (lon, lat)
