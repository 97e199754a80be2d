-- uses: planar_measures
SELECT id, x, y FROM planar_measures WHERE layer = 'grid'
