WITH months AS (
    SELECT area_id, month_num, coalesce(amount, 0)::DECIMAL(25, 2) AS month_actual,
        if(patch_id IS NULL, month_budget, budget_amount)::DECIMAL(25, 2) AS month_budget, patch_id
    FROM (SELECT area_id, month_num, sum(amount) AS amount FROM {typed_expenses} WHERE amount IS NOT NULL GROUP BY ALL)
    FULL JOIN {month_budgets} USING (area_id, month_num)
    FULL JOIN {latest_patches} USING (area_id, month_num)
    WHERE area_id IS NOT NULL AND month_num BETWEEN 1 AND 12
)
SELECT *, (month_budget - month_actual)::DECIMAL(25, 2) AS remaining FROM months
