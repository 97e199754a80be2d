-- uses: snapshots current_sites current_catchments
WITH stocked AS (
    SELECT station_id, hour_slot FROM snapshots SEMI JOIN current_sites USING (station_id)
    GROUP BY ALL
    HAVING avg(if(bikes > 0 AND is_renting = 1, 1, 0)) >= 0.5
), served AS (
    SELECT DISTINCT hour_slot, point_id FROM stocked JOIN current_catchments USING (station_id)
), covered AS (
    SELECT DISTINCT point_id, population FROM current_catchments
)
SELECT hour_slot,
       (SELECT count(*) FROM stocked s WHERE s.hour_slot = h.hour_slot) AS stocked_stations,
       ifnull(fsum(population), 0) AS covered_population,
       ifnull(fsum(population) FILTER (served.point_id IS NULL), 0) AS population_without_bikes
FROM (SELECT DISTINCT hour_slot FROM snapshots) h
LEFT JOIN covered ON true
LEFT JOIN served USING (hour_slot, point_id)
GROUP BY h.hour_slot
