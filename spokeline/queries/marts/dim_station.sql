-- A version's class is the first quartile of current stations that holds a value as high as its own.
-- uses: station_population_500m home_communes
WITH versions AS (
    SELECT v.*, nomcom, insee, numdep, population_500m AS nearby,
           (SELECT max(population_total) FROM commune_population p WHERE p.nomcom = h.nomcom)
               AS declared
    FROM stations_scd v
    JOIN station_population_500m USING (station_id, valid_from)
    LEFT JOIN home_communes h USING (lon, lat)
    QUALIFY id = max(id) OVER (PARTITION BY station_id, valid_from)
), tiles AS (
    SELECT capacity, ntile(4) OVER (ORDER BY capacity NULLS LAST) AS by_size,
           nearby, ntile(4) OVER (ORDER BY nearby) AS by_density
    FROM versions WHERE current_validity
)
SELECT station_id, station_code, name AS station_name, capacity,
       ['Q1-Small', 'Q2-Medium', 'Q3-Large', 'Q4-XLarge'][
           (SELECT coalesce(min(by_size), 4) FROM tiles WHERE tiles.capacity >= v.capacity)
       ] AS station_size_category,
       lon, lat, nomcom AS commune_name, insee AS commune_code, declared AS commune_population,
       numdep AS department_number, nearby AS population_500m,
       if(nearby > 0 AND capacity > 0, floor(nearby / capacity + 0.5), NULL)
           AS local_population_per_bike,
       ['Peripheral', 'Suburban', 'Urban', 'Urban Core'][
           (SELECT coalesce(min(by_density), 4) FROM tiles WHERE tiles.nearby >= v.nearby)
       ] AS population_density_500m,
       rental_methods, valid_from, valid_to, current_validity,
       nomcom IS NOT NULL AS has_geo_enrichment, declared IS NOT NULL AS has_commune_population,
       nearby > 0 AS has_local_population_500m
FROM versions v
