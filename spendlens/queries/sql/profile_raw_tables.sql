SELECT * REPLACE (
    CASE WHEN table_name <> 'areas'
        AND column_name IN ('area_id', 'expense_type', 'vendor', 'approver', 'month_name', 'currency')
        THEN distinct_count
    END AS distinct_count
)
FROM {column_figures}
