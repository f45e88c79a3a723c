SELECT * EXCLUDE (division) FROM {quarterly_variance}
ORDER BY variance DESC NULLS LAST, area_name NULLS LAST, quarter, total_actual NULLS LAST, total_budget NULLS LAST
LIMIT 5
