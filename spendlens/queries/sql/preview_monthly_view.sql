FROM {monthly_variance}
ORDER BY month_num, variance NULLS LAST, area_name NULLS LAST, division NULLS LAST, month_name NULLS LAST,
    expense_type, total_budget NULLS LAST
LIMIT 10
