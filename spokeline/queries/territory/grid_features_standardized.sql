-- uses: enrich_grid
WITH features AS (
    SELECT id, unnest(['z_population', 'z_residentiel', 'z_commercial']) AS feature,
           unnest([population_totale, usage_residentiel, usage_commercial]) AS amount
    FROM enrich_grid
), scores AS (
    SELECT id, feature,
           if(stddev_pop(amount) OVER cells > 1e-9,
              (amount - avg(amount) OVER cells) / stddev_pop(amount) OVER cells, 0) AS score
    FROM features
    WINDOW cells AS (PARTITION BY feature)
)
FROM scores PIVOT (max(score) FOR feature IN ('z_population', 'z_residentiel', 'z_commercial'))
