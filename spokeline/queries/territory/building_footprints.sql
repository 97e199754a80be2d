-- uses: planar_measures
SELECT building_id, numdep, ifnull(area, 0) AS area_m2, x AS centroid_x, y AS centroid_y,
       ifnull(len(geometry), 0)::INT AS polygon_count,
       ifnull(len(flatten(geometry)) - len(geometry), 0)::INT AS hole_count
FROM buildings LEFT JOIN (FROM planar_measures WHERE layer = 'buildings') ON id = building_id
