WITH counts AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (cost_center IS NULL) AS null_cost_center,
        count(*) FILTER (expense_type IS NULL) AS null_expense_type,
        count(*) FILTER (approver IS NULL OR approver = 'Pending') AS missing_approver,
        count(*) FILTER (short_date IS NULL) AS unparsed_short_date,
        count(*) FILTER (expense_date IS NULL) AS unparsed_date,
        count(*) FILTER (regexp_matches(amount_raw, '[$,]')) AS formatted_amount,
        count(*) FILTER (uses > 1) AS repeated_id
    FROM (SELECT *, count(*) OVER (PARTITION BY expense_id) AS uses FROM {typed_ledger})
)
SELECT issue, row_count,
    (((row_count * 2000 + total_rows) // nullif(2 * total_rows, 0)) * 0.1)::DECIMAL(4, 1) AS pct_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME issue VALUE row_count)
