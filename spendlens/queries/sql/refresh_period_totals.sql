SELECT area_id, quarter,
    coalesce(sum(amount) FILTER (delivery_id IS NULL), 0)::DECIMAL(25, 2) AS opening_total,
    coalesce(sum(amount) FILTER (delivery_id IS NOT NULL), 0)::DECIMAL(25, 2) AS added_total,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_actual,
    count(delivery_id) AS added_rows, count(delivery_id) = count(*) AS is_new
FROM {typed_expenses}
WHERE expense_date IS NOT NULL
GROUP BY ALL
