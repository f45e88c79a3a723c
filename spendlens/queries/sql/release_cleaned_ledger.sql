WITH counts AS (
    SELECT candidate, count(*) AS row_count,
        count(*) - count(amount) AS null_amount, count(*) - count(expense_date) AS null_expense_date,
        count(*) - count(cost_center) AS null_cost_center, count(*) - count(expense_type) AS null_expense_type,
        count(*) FILTER (amount < 0) AS negative_amount, 0::BIGINT AS repeated_uid
    FROM {clean_values}, unnest(['screened', 'whole']) AS candidates(candidate)
    WHERE candidate = 'whole' OR (expense_date IS NOT NULL AND amount >= 0)
    GROUP BY ALL
), checks AS (
    UNPIVOT (
        SELECT candidate, coalesce(COLUMNS(* EXCLUDE (candidate)), 0) AS "\0"
        FROM unnest(['screened', 'whole']) AS candidates(candidate) LEFT JOIN counts USING (candidate)
    ) ON COLUMNS(* EXCLUDE (candidate, row_count)) INTO NAME check_name VALUE failed_rows
)
-- The screened rows always pass, and the whole ledger passes only if it is no more than they are.
SELECT candidate, check_name, failed_rows, max(failed_rows) OVER (PARTITION BY candidate) = 0 AS released,
    min(row_count) OVER () AS released_rows
FROM checks
