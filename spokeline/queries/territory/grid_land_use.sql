-- uses: cell_buildings building_labels
SELECT id, label, count(*) AS building_count, fsum(area_m2) AS area_m2
FROM cell_buildings JOIN building_labels USING (building_id)
GROUP BY ALL
