WITH parts AS (
    SELECT area_id, quarter, 'spending' AS cause, coalesce(expense_type, 'Sin Clasificar') AS expense_type, amount
    FROM {typed_ledger}
    UNION ALL
    SELECT area_id, ceil(month_num / 3)::INT, 'budget', NULL, -budget_amount FROM budget
)
SELECT area_id, moved::INT AS quarter, cause, expense_type,
    (coalesce(sum(amount) FILTER (parts.quarter = moved), 0)
        - coalesce(sum(amount) FILTER (parts.quarter = moved - 1), 0))::DECIMAL(25, 2) AS change
FROM (SELECT *, unnest([2, 3, 4]) AS moved FROM parts) AS parts
WHERE area_id IS NOT NULL
GROUP BY area_id, moved, cause, expense_type
HAVING change <> 0
