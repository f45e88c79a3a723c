WITH keys AS (
    SELECT 'expenses_raw' AS table_name, expense_id IS NULL AS incomplete, count(*) AS n
    FROM expenses_raw GROUP BY expense_id
    UNION ALL SELECT 'areas', area_id IS NULL, count(*) FROM areas GROUP BY area_id
    UNION ALL SELECT 'budget', area_id IS NULL OR month_num IS NULL, count(*) FROM budget GROUP BY area_id, month_num
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (incomplete), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT incomplete) AS distinct_keys,
    count(*) FILTER (NOT incomplete AND n > 1) AS repeated_keys,
    distinct_keys = total_rows AS is_unique
FROM (VALUES ('areas'), ('expenses_raw'), ('budget')) AS tables(table_name) LEFT JOIN keys USING (table_name)
GROUP BY table_name
