-- uses: rated_snapshots home_communes
SELECT ifnull(insee, -1) AS commune_code, count(*) AS snapshots,
       count(*) FILTER (rush) AS rush_snapshots, count(*) FILTER (lacks_bikes) AS critical_snapshots,
       count(*) FILTER (rush AND lacks_bikes) AS rush_critical_snapshots,
       nullif(corr(rush::INT, lacks_bikes::INT), 'NaN') AS correlation
FROM (SELECT *, hour(wall_clock) IN (7, 8, 9, 17, 18, 19) AS rush FROM rated_snapshots)
LEFT JOIN home_communes USING (lon, lat)
GROUP BY ALL
