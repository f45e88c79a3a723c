SELECT * REPLACE (coalesce(expense_type, 'Sin Clasificar') AS expense_type) FROM expenses_raw
