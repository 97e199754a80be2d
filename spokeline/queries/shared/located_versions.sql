-- uses: metres
SELECT * FROM stations_scd LEFT JOIN metres USING (lon, lat)
