SELECT area_id, quarter, sum(amount)::DECIMAL(25, 2) AS total_actual, total_budget,
    (total_actual - total_budget)::DECIMAL(25, 2) AS variance
FROM {typed_ledger} JOIN {budget_by_period} USING (area_id, quarter)
GROUP BY area_id, quarter, total_budget
