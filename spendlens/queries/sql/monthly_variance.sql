WITH totals AS (
    SELECT areas.area_name, division, month_name, month_num, coalesce(expense_type, 'Sin Clasificar') AS expense_type,
        sum(amount)::DECIMAL(25, 2) AS total_actual, budget_amount::DECIMAL(25, 2) AS total_budget
    FROM {typed_ledger} JOIN budget USING (area_id, month_num) JOIN areas USING (area_id)
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (total_actual - total_budget)::DECIMAL(25, 2) AS variance,
    (sign(variance) * sign(total_budget)
        * (((abs(variance) * 100)::HUGEINT * 20000 + (abs(total_budget) * 100)::HUGEINT)
            // nullif((abs(total_budget) * 200)::HUGEINT, 0)) * 0.01)::DECIMAL(25, 2) AS pct_variance,
    ['BAJO', 'EN META', 'SOBRE'][2 + coalesce(sign(variance), 0)] AS status
FROM totals
