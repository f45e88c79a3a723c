SELECT table_name, area_id, count(*) AS row_count
FROM (SELECT 'expenses_raw' AS table_name, area_id FROM expenses_raw UNION ALL SELECT 'budget', area_id FROM budget)
ANTI JOIN areas USING (area_id)
WHERE area_id IS NOT NULL
GROUP BY ALL
