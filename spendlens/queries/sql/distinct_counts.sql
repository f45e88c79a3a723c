SELECT count(DISTINCT COLUMNS(['area_id', 'expense_type', 'vendor', 'approver'])) AS "distinct_\0" FROM expenses_raw
