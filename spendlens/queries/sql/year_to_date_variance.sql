WITH months AS (
    SELECT area_id, month_num, coalesce(amount, 0)::DECIMAL(25, 2) AS month_actual,
        coalesce(month_budget, 0)::DECIMAL(25, 2) AS month_budget
    FROM (SELECT DISTINCT area_id, unnest(range(1, 13))::INT AS month_num FROM budget WHERE area_id IS NOT NULL)
    LEFT JOIN {month_budgets} USING (area_id, month_num)
    LEFT JOIN (
        SELECT area_id, month_num, sum(amount) AS amount
        FROM {typed_ledger}
        WHERE year(expense_date) = 2024
        GROUP BY ALL
    ) USING (area_id, month_num)
)
SELECT *, (sum(month_actual) OVER so_far)::DECIMAL(25, 2) AS ytd_actual,
    (sum(month_budget) OVER so_far)::DECIMAL(25, 2) AS ytd_budget,
    (sum(month_actual - month_budget) OVER so_far)::DECIMAL(25, 2) AS ytd_variance
FROM months
WINDOW so_far AS (PARTITION BY area_id ORDER BY month_num)
