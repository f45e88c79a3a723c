SELECT area_id, ceil(month_num / 3)::INT AS quarter, sum(budget_amount)::DECIMAL(25, 2) AS total_budget,
    count(DISTINCT month_num) AS months_present
FROM budget
GROUP BY ALL
