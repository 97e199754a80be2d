FROM stations_scd QUALIFY rank() OVER (ORDER BY last_extracted_at DESC) = 1
