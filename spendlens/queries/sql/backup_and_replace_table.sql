SELECT 'backup' AS table_role, count(*) AS row_count, 9 AS column_count,
    count(*) - count(COLUMNS(['cost_center', 'expense_type', 'approver'])) AS "nulls_\0"
FROM expenses_raw
UNION ALL
SELECT 'current', count(*), 12, 0, 0, 0 FROM expenses_raw
