-- uses: building_labels
SELECT label, count(*) AS building_count, fsum(area_m2) AS area_m2,
       count(*) FILTER (labels = 1) AS sole_use_count
FROM (SELECT *, count(*) OVER (PARTITION BY building_id) AS labels FROM building_labels)
GROUP BY ALL
