WITH tiled AS (
    SELECT id, station_id, capacity,
           (ntile(4) OVER (ORDER BY capacity NULLS LAST, station_id, id))::INT AS quartile
    FROM stations_scd WHERE current_validity
), cut AS (
    SELECT *, max(capacity) FILTER (quartile = 1) OVER () AS q1_capacity,
              max(capacity) FILTER (quartile = 2) OVER () AS q2_capacity,
              max(capacity) FILTER (quartile = 3) OVER () AS q3_capacity
    FROM tiled
)
SELECT *, ['Q1-Small', 'Q2-Medium', 'Q3-Large', 'Q4-XLarge'][
    (SELECT coalesce(min(quartile), 4) FROM tiled WHERE tiled.capacity >= cut.capacity)
] AS station_size_category
FROM cut
