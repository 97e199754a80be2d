-- uses: hourly_station_status
SELECT station_id, hour_slot, snapshot_count, is_complete_hour, COLUMNS('_bikes_available$'),
       avg_docks_available, COLUMNS('^critical_')
FROM hourly_station_status
