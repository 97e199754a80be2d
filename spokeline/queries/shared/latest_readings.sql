FROM station_status QUALIFY rank() OVER (ORDER BY extracted_at DESC) = 1
