SELECT *
FROM {quarterly_variance}
ORDER BY area_name NULLS LAST, quarter, division NULLS LAST, total_actual NULLS LAST, total_budget NULLS LAST
LIMIT 10
