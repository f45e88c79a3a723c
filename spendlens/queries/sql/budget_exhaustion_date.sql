SELECT area_id, annual_budget, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS annual_actual,
    min(expense_date) FILTER (spent > annual_budget) AS exhausted_on,
    (arg_min(spent, expense_date) FILTER (spent > annual_budget))::DECIMAL(25, 2) AS spent_by_then
FROM (SELECT area_id, sum(budget_amount)::DECIMAL(25, 2) AS annual_budget FROM budget GROUP BY ALL)
LEFT JOIN (
    SELECT *, sum(amount) OVER (PARTITION BY area_id ORDER BY expense_date) AS spent
    FROM {typed_ledger}
    WHERE year(expense_date) = 2024
) USING (area_id)
WHERE area_id IS NOT NULL AND annual_budget > 0
GROUP BY ALL
