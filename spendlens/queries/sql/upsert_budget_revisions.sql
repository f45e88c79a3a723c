SELECT *, NULL::BIGINT AS patch_id, 'kept' AS outcome FROM budget ANTI JOIN {keyed_patches} USING (area_id, month_num)
UNION ALL BY NAME
SELECT * EXCLUDE (entered_at, budget_rows, month_budget), if(budget_rows > 0, 'updated', 'inserted') AS outcome
FROM {latest_patches} LEFT JOIN {month_budgets} USING (area_id, month_num)
