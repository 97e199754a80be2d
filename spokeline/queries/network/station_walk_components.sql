-- uses: current_sites walks
WITH RECURSIVE reach(station_id, reached) AS (
    SELECT station_id, station_id FROM current_sites
    UNION SELECT station_id, destination FROM reach JOIN walks ON origin = reached
)
SELECT station_id, component_id, count(*) OVER component AS component_stations,
       (sum(ifnull(capacity, 0)) OVER component)::BIGINT AS component_capacity,
       (SELECT count(*) FROM walks WHERE origin = station_id) AS neighbor_count
FROM current_sites
JOIN (SELECT station_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (station_id)
WINDOW component AS (PARTITION BY component_id)
