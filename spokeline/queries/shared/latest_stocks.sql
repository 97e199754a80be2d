-- The current stations with coordinates that reported in the latest poll.
-- uses: snapshots latest_readings current_sites
SELECT station_id, num_bikes_available, is_renting, capacity, x, y
FROM snapshots SEMI JOIN latest_readings USING (id) JOIN current_sites USING (station_id)
WHERE lon IS NOT NULL AND lat IS NOT NULL
