-- uses: snapshots halved_status
SELECT s.station_id, s.extracted_at, wall_clock::DATE AS day_date,
       s.station_id || '|' || epoch_us(s.extracted_at) AS snapshot_key, id, s.num_bikes_available,
       s.mechanical_available, s.ebikes_available, s.num_docks_available, load_run
FROM snapshots s JOIN halved_status USING (id)
