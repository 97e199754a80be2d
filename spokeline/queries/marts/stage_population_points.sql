-- uses: located_points
SELECT point_id, population, x, y FROM located_points
