SELECT area_id, min(month_num) AS first_month, max(month_num) AS last_month, count(*)::INT AS month_count,
    sum(month_actual - month_budget)::DECIMAL(25, 2) AS total_variance
FROM (
    SELECT *, count(*) FILTER (month_actual <= month_budget) OVER (PARTITION BY area_id ORDER BY month_num) AS breaks
    FROM {year_to_date_variance}
)
WHERE month_actual > month_budget
GROUP BY area_id, breaks
HAVING month_count >= 2
