SELECT 'areas' AS table_name, (SELECT count(*) FROM areas) AS row_count
UNION ALL SELECT 'expenses_raw', (SELECT count(*) FROM expenses_raw)
UNION ALL SELECT 'budget', (SELECT count(*) FROM budget)
