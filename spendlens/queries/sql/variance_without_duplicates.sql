WITH surplus AS (
    SELECT area_id, quarter, expense_id, amount FROM {typed_ledger}
    QUALIFY row_number() OVER (
        PARTITION BY date_raw, area_id, area_label, expense_type, vendor, amount_raw, approver,
            if(regexp_full_match(coalesce(cost_center, ''), ' *'), '9999-Desconocido', cost_center)
    ) > 1
)
SELECT area_id, quarter, total_actual, total_budget, variance, count(expense_id) AS surplus_rows,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS surplus_amount,
    (variance - surplus_amount)::DECIMAL(25, 2) AS adjusted_variance,
    ((variance > 0) <> (adjusted_variance > 0)) IS TRUE AS verdict_changes
FROM {area_quarter_variance} LEFT JOIN surplus USING (area_id, quarter)
GROUP BY area_id, quarter, total_actual, total_budget, variance
