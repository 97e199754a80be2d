WITH polygons AS (
    SELECT insee, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part FROM communes
), rings AS (
    SELECT insee, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_number
    FROM polygons
)
SELECT insee, part, ring_number, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
FROM rings
