-- uses: latest_stocks walks
WITH RECURSIVE reach(station_id, hops, supply_station_id) USING KEY (station_id) AS (
    SELECT station_id, 0, station_id FROM latest_stocks
    WHERE num_bikes_available >= 10 AND is_renting = 1
    UNION ALL
    SELECT destination, min(hops) + 1, min(supply_station_id)
    FROM reach JOIN walks ON origin = station_id
    WHERE destination IN (SELECT station_id FROM latest_stocks)
      AND destination NOT IN (SELECT station_id FROM recurring.reach)
    GROUP BY destination
)
SELECT station_id, num_bikes_available, hops, supply_station_id
FROM latest_stocks LEFT JOIN reach USING (station_id)
