SELECT count(*) AS total_rows,
    count(*) FILTER (amount IS NULL) AS nulls_amount,
    count(*) FILTER (expense_date IS NULL) AS nulls_expense_date,
    count(*) FILTER (cost_center IS NULL) AS nulls_cost_center,
    count(*) FILTER (expense_type IS NULL) AS nulls_expense_type,
    count(*) FILTER (amount < 0) AS negative_count,
    count(*) AS distinct_keys, min(amount) AS min_amount, max(amount) AS max_amount,
    (sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0)) * 0.01)
        ::DECIMAL(15, 2) AS avg_amount
FROM {clean_values}
