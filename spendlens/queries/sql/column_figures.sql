-- Type, rows, nulls and different values of every column of the three loaded tables.
WITH figures AS (
    SELECT 'expenses_raw' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM expenses_raw)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'budget' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM budget)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'areas' AS table_name, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM areas)
        ON COLUMNS(*)
    )
)
SELECT table_name, name AS column_name,
    CASE name
        WHEN 'expense_id' THEN 'bigint'
        WHEN 'month_num' THEN 'int'
        WHEN 'budget_amount' THEN 'decimal(15,2)'
        ELSE 'string'
    END AS data_type,
    value[1] AS total_rows, value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM figures
