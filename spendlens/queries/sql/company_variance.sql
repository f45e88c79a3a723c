SELECT quarter, sum(amount)::DECIMAL(25, 2) AS total_actual, total_budget,
    (total_actual - total_budget)::DECIMAL(25, 2) AS variance,
    if(total_actual > total_budget, 'Sí', 'No') AS over_budget
FROM {typed_ledger}
JOIN (SELECT quarter, sum(total_budget)::DECIMAL(25, 2) AS total_budget FROM {budget_by_period} GROUP BY ALL)
    USING (quarter)
GROUP BY quarter, total_budget
