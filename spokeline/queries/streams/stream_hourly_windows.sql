-- uses: hourly_station_status
FROM hourly_station_status
