-- uses: ingest_station_information
SELECT * EXCLUDE (rental_methods, station_opening_hours, last_updated_at)
FROM ingest_station_information
