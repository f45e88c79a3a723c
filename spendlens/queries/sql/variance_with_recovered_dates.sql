SELECT area_id, quarter, sum(amount)::DECIMAL(25, 2) AS total_actual, total_budget,
    (total_actual - total_budget)::DECIMAL(25, 2) AS variance, count(short_date) AS recovered_rows,
    coalesce(sum(amount) FILTER (short_date IS NOT NULL), 0)::DECIMAL(25, 2) AS recovered_amount
FROM (SELECT * REPLACE (coalesce(quarter, quarter(short_date))::INT AS quarter) FROM {typed_ledger})
JOIN {budget_by_period} USING (area_id, quarter)
GROUP BY area_id, quarter, total_budget
