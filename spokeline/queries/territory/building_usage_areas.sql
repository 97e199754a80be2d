-- uses: building_labels
SELECT building_id, area_m2, area_m2 * COLUMNS('^usage_.*') AS '\0'
FROM building_labels PIVOT (count(*) FOR label IN (
    'Résidentiel' AS usage_residentiel, 'Commercial et services' AS usage_commercial,
    'Industriel' AS usage_industriel, 'Sportif' AS usage_sportif, 'Religieux' AS usage_religieux,
    'Indifférencié' AS usage_indifferencie, 'Agricole' AS usage_agricole,
    'Annexe' AS usage_annexe, 'unknown' AS usage_unknown
))
