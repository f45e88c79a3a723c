SELECT *, EXISTS (FROM areas WHERE area_name = stated_name AND areas.area_id <> stated.area_id) AS names_other_area
FROM (
    SELECT 'expenses_raw' AS table_name, area_id, area_label AS stated_name, count(*) AS row_count
    FROM expenses_raw GROUP BY ALL
    UNION ALL SELECT 'budget', area_id, area_name, count(*) FROM budget GROUP BY ALL
) AS stated
WHERE stated_name IS NOT NULL
    AND area_id IN (SELECT area_id FROM areas)
    AND NOT EXISTS (FROM areas WHERE area_name = stated_name AND areas.area_id = stated.area_id)
