-- uses: metres
SELECT * FROM population_points LEFT JOIN metres USING (lon, lat)
