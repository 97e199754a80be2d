-- uses: building_footprints
WITH parts AS (
    SELECT building_id, unnest(string_split(
        rtrim(regexp_replace(coalesce(bdtopo_bat_l_usage_1, 'unknown'), '^\([0-9]+:', ''), ')'), ','
    )) AS part
    FROM buildings
)
SELECT DISTINCT building_id, area_m2, regexp_replace(part, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS label
FROM parts JOIN building_footprints USING (building_id)
