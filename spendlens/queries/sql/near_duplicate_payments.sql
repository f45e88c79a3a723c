SELECT area_id, vendor, amount, expense_date, count(*) AS row_count, min(expense_id) AS first_expense_id,
    max(expense_date) OVER (
        PARTITION BY area_id, vendor, amount ORDER BY expense_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS previous_date
FROM {typed_ledger}
WHERE area_id IS NOT NULL AND vendor IS NOT NULL AND expense_date IS NOT NULL AND amount > 0
GROUP BY area_id, vendor, amount, expense_date
QUALIFY row_count >= 2 OR previous_date IS NOT NULL
