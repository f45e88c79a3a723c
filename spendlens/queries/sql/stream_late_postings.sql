SELECT area_id, year(expense_date)::INT AS year, quarter, count(*) AS late_rows,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS late_amount, max(days_late)::INT AS max_days_late
FROM (
    SELECT *, timezone('UTC', sent_at)::DATE - last_day(make_date(year(expense_date), 3 * quarter, 1)) AS days_late
    FROM {typed_feed}
)
WHERE days_late >= 1
GROUP BY ALL
