-- uses: rated_snapshots home_communes neighbour_availability_500m snapshot_calendar
SELECT ifnull(insee, -1) AS commune_code, time_period, count(*) AS snapshots,
       count(*) FILTER (lacks_bikes) AS critical_snapshots,
       count(*) FILTER (lacks_bikes AND neighbor_bikes_available_500m >= 10) AS critical_with_supply,
       critical_with_supply / nullif(critical_snapshots, 0) AS supply_share
FROM rated_snapshots JOIN snapshot_calendar USING (extracted_at)
LEFT JOIN home_communes USING (lon, lat)
LEFT JOIN neighbour_availability_500m USING (station_id, extracted_at)
GROUP BY 1, 2
