-- uses: current_catchments
WITH stations AS (
    SELECT station_id, name AS station_name, capacity, fsum(population) AS population_500m,
           floor(population_500m / capacity + 0.5) AS local_population_per_bike
    FROM stations_scd JOIN current_catchments USING (station_id)
    WHERE current_validity AND capacity > 0
    GROUP BY 1, 2, 3
    HAVING population_500m > 0
)
SELECT (row_number() OVER (ORDER BY local_population_per_bike DESC, station_id))::INT
           AS pressure_rank, *
FROM stations
QUALIFY pressure_rank <= 20
