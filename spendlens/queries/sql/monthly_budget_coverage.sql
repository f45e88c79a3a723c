SELECT month_name, month_num, count(*) AS row_count, count(DISTINCT area_id) AS areas_covered,
    sum(budget_amount)::DECIMAL(25, 2) AS total_budget
FROM budget
GROUP BY ALL
