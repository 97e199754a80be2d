-- uses: containing_communes
SELECT point_id, insee, lat, lon, population
FROM population_points JOIN containing_communes USING (lon, lat) JOIN communes USING (insee)
WHERE numdep IN (75, 92, 93, 94)
