SELECT model_name, id, station_id, station_code, name, capacity,
       CASE WHEN lat IS NOT NULL THEN lon END AS point_x,
       CASE WHEN lon IS NOT NULL THEN lat END AS point_y,
       rental_methods, station_opening_hours, valid_from,
       CASE WHEN model_name = 'historical' THEN valid_to END AS valid_to,
       current_validity, last_updated_at, extracted_at, last_extracted_at
FROM (SELECT 'historical' AS model_name, * FROM stations_scd
      UNION ALL SELECT 'current', * FROM stations_scd WHERE current_validity)
