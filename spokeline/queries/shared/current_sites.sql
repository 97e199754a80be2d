-- uses: located_versions
SELECT station_id, capacity, lon, lat, x, y FROM located_versions WHERE current_validity
