WITH running AS (
    SELECT area_id, month_num, month_budget, delivery_id, sent_at,
        (coalesce(month_actual, 0) + sum(amount) OVER (PARTITION BY area_id, month_num ORDER BY sent_at, delivery_id))
            ::DECIMAL(25, 2) AS running_total
    FROM {typed_feed}
    JOIN {month_budgets} USING (area_id, month_num)
    LEFT JOIN {month_actuals} USING (area_id, month_num)
    WHERE amount IS NOT NULL AND coalesce(month_actual, 0) <= month_budget
)
FROM running
WHERE running_total > month_budget
QUALIFY row_number() OVER (PARTITION BY area_id, month_num ORDER BY sent_at, delivery_id) = 1
