SELECT quarter, month_num, count(*) AS row_count, sum(amount)::DECIMAL(25, 2) AS total_actual
FROM {typed_ledger}
WHERE expense_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
