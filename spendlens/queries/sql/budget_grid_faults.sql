SELECT area_id, month_num,
    CASE WHEN budget_rows IS NULL THEN 'missing' WHEN budget_rows > 1 THEN 'repeated' ELSE 'no_amount' END AS fault,
    coalesce(budget_rows, 0) AS budget_rows, coalesce(month_actual, 0)::DECIMAL(25, 2) AS total_actual
FROM (SELECT DISTINCT area_id, unnest(range(1, 13))::INT AS month_num FROM areas)
LEFT JOIN {month_budgets} USING (area_id, month_num)
LEFT JOIN {month_actuals} USING (area_id, month_num)
WHERE budget_rows IS DISTINCT FROM 1 OR month_budget IS NULL
