SELECT area_id, count(*) AS total_rows,
    count(*) FILTER (regexp_full_match(coalesce(cost_center, ''), ' *')) AS missing_cost_center,
    count(*) FILTER (expense_type IS NULL) AS missing_expense_type,
    count(*) FILTER (approver IS NULL OR approver = 'Pending') AS missing_approver,
    count(*) FILTER (amount_raw IS NOT NULL AND amount IS NULL) AS failed_count,
    count(*) FILTER (expense_date IS NULL) AS unparsed_count,
    count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (
        regexp_matches(cost_center, '[^ ]') AND expense_type IS NOT NULL AND approver <> 'Pending'
        AND expense_date IS NOT NULL AND (amount_raw IS NULL OR amount >= 0)
    ) AS clean_rows,
    (((clean_rows * 2000 + total_rows) // nullif(2 * total_rows, 0)) * 0.1)::DECIMAL(4, 1) AS pct_clean
FROM {typed_ledger}
GROUP BY area_id
