SELECT count(*) AS total_rows, (SELECT 12 * count(DISTINCT area_id) FROM areas) AS expected_rows,
    sum(budget_amount)::DECIMAL(25, 2) AS total_budget
FROM budget
