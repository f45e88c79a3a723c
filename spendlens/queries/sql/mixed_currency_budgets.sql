WITH by_currency AS (
    SELECT area_id, ceil(month_num / 3)::INT AS quarter, upper(currency) AS currency,
        count(*) AS budget_rows, sum(budget_amount)::DECIMAL(25, 2) AS total_budget
    FROM budget
    WHERE area_id IS NOT NULL AND month_num IS NOT NULL AND currency IS NOT NULL
    GROUP BY 1, 2, 3
)
FROM by_currency
QUALIFY count(*) OVER (PARTITION BY area_id, quarter) > 1
