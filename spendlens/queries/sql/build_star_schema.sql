SELECT area_id, expense_date, coalesce(expense_type, 'Sin Clasificar') AS expense_type,
    sum(amount)::DECIMAL(25, 2) AS total_actual, year(expense_date)::INT AS year, quarter, month_num
FROM {typed_ledger}
WHERE expense_date IS NOT NULL
GROUP BY ALL
