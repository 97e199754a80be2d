-- Each version with the one before it, as the struct `earlier`.
SELECT *, lag(v) OVER (PARTITION BY station_id ORDER BY valid_from, id) AS earlier
FROM stations_scd v
