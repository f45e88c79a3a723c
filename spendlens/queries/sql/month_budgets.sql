SELECT area_id, month_num, count(*) AS budget_rows, sum(budget_amount)::DECIMAL(25, 2) AS month_budget
FROM budget
WHERE area_id IS NOT NULL AND month_num IS NOT NULL
GROUP BY ALL
