WITH quartiles AS (
    SELECT expense_type, quantile_cont(amount::DECIMAL(20, 4), [0.25, 0.75]) AS q FROM {clean_values} GROUP BY ALL
)
SELECT expense_id, expense_type, amount,
    (4 * q[1] - 3 * q[2])::DECIMAL(20, 4) AS lower_fence, (4 * q[2] - 3 * q[1])::DECIMAL(20, 4) AS upper_fence
FROM {clean_values} JOIN quartiles USING (expense_type)
WHERE amount < lower_fence OR amount > upper_fence
