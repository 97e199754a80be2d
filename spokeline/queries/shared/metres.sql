-- Lambert-93 coordinates of every distinct position in the tables.
WITH positions AS (
    SELECT lon, lat FROM stations_scd
    UNION SELECT lon, lat FROM population_points
    UNION SELECT v.x, v.y FROM (SELECT unnest(flatten(flatten(geometry))) AS v FROM communes)
), polar AS (
    SELECT lon, lat, 0.0818191910428158::DOUBLE AS e, 0.7256077650532670::DOUBLE AS n,
           tan(pi() / 4 - radians(lat) / 2)
               / pow((1 - e * sin(radians(lat))) / (1 + e * sin(radians(lat))), e / 2) AS t,
           11754255.426096 * pow(t, n) AS rho, n * radians(lon - 3) AS theta
    FROM positions
    WHERE isfinite(lon) AND abs(lat) < 90
)
SELECT lon, lat, 700000 + rho * sin(theta) AS x, 12655612.049876 - rho * cos(theta) AS y
FROM polar
