-- The last loaded version that was valid at each reading.
SELECT s.id, max(v.id) AS version_id, arg_max_null(v.capacity, v.id) AS capacity
FROM station_status s LEFT JOIN stations_scd v
  ON v.station_id = s.station_id AND v.valid_from <= s.extracted_at
 AND s.extracted_at < coalesce(v.valid_to, 'infinity')
GROUP BY s.id
