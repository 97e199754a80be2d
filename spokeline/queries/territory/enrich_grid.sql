-- uses: grid_population cell_buildings building_usage_areas
WITH areas AS (
    SELECT id, population_totale, ifnull(fsum(COLUMNS('^usage_.*')), 0) AS '\0'
    FROM grid_population LEFT JOIN cell_buildings USING (id)
    LEFT JOIN (SELECT * EXCLUDE (usage_annexe, usage_unknown) FROM building_usage_areas)
        USING (building_id)
    GROUP BY id, population_totale
), totalled AS (
    SELECT *, list_sum([*COLUMNS('^usage_')]) AS surface_totale FROM areas
)
SELECT *, if(surface_totale > 0, COLUMNS('^usage_(.*)') / surface_totale, 0) AS 'ratio_\1'
FROM totalled
