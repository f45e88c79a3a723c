SELECT view_name, period, count(*) AS row_count, count(*) FILTER (variance > 0) AS over_budget_rows,
    sum(total_actual)::DECIMAL(25, 2) AS total_actual
FROM (
    SELECT 'quarterly_variance' AS view_name, quarter AS period, variance, total_actual FROM {quarterly_variance}
    UNION ALL
    SELECT 'monthly_variance', month_num, variance, total_actual FROM {monthly_variance}
)
GROUP BY ALL
