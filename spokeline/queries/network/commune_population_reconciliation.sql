-- uses: containing_communes
WITH counted AS (
    SELECT insee, nomcom, count(point_id) AS point_count,
           ifnull(fsum(population), 0) AS point_population
    FROM communes
    LEFT JOIN (FROM containing_communes JOIN population_points USING (lon, lat)) USING (insee)
    GROUP BY ALL
)
SELECT counted.*, count(d.nomcom) AS declared_rows, max(population_total) AS declared_population,
       if(declared_population > 0, point_population / declared_population, NULL) AS population_ratio
FROM counted LEFT JOIN commune_population d USING (nomcom)
GROUP BY 1, 2, 3, 4
