-- The edges of buildings and grid cells; `o` is the first vertex of the edge's ring.
WITH polygons AS (
    SELECT layer, id, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part
    FROM (SELECT 'grid' AS layer, id, geometry FROM grid_cells
          UNION ALL SELECT 'buildings', building_id, geometry FROM buildings)
), rings AS (
    SELECT layer, id, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_number
    FROM polygons
)
SELECT layer, id, part, ring_number, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
FROM rings
