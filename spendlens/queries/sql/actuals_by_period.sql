SELECT area_id, year(expense_date)::INT AS year, quarter, count(*) AS row_count,
    sum(amount)::DECIMAL(25, 2) AS total_actual
FROM {typed_ledger}
WHERE quarter IS NOT NULL
GROUP BY ALL
