SELECT count(*) FILTER (regexp_full_match(coalesce(cost_center, ''), ' *')) AS missing_cost_center,
    count(*) FILTER (expense_type IS NULL) AS missing_expense_type,
    count(*) FILTER (approver IS NULL OR approver = 'Pending') AS missing_approver,
    count(*) FILTER (amount_raw IS NOT NULL AND amount IS NULL) AS failed_count,
    count(*) FILTER (expense_date IS NULL) AS unparsed_count,
    count(*) FILTER (amount < 0) AS negative_count,
    0::BIGINT AS missing_cost_center_after
FROM {typed_ledger}
