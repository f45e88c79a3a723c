WITH bridge AS (
    FROM {reconciliation_bridge}
), defects AS (
    FROM {cleaning_checks}
), counts AS (
    SELECT failed_count AS amounts_convert, unparsed_count AS dates_convert, negative_count AS no_negative_amounts,
        (SELECT sum(row_count - 1) FROM {duplicate_rows}) AS no_repeated_expenses,
        (SELECT count(*) - count(DISTINCT expense_id) FROM expenses_raw) AS expense_ids_unique,
        (SELECT count(*) - count(DISTINCT area_id) FROM areas) AS area_ids_unique,
        (SELECT count(*) - count(amount_raw) FROM expenses_raw) AS amounts_present,
        (SELECT count(*) FROM budget WHERE area_id IS NULL OR month_num IS NULL) AS budget_keys_present,
        (SELECT count(*) FROM budget WHERE month_num NOT BETWEEN 1 AND 12) AS budget_months_valid,
        (SELECT count(*) - count(budget_amount) FROM budget) AS budget_amounts_present,
        (SELECT sum(budget_rows - 1) FROM {month_budgets}) AS budget_months_unique,
        (SELECT count(area_id) FROM budget ANTI JOIN areas USING (area_id)) AS budget_areas_known,
        (SELECT count(*) FROM {budget_grid_faults} WHERE fault = 'missing') AS budget_complete,
        (SELECT greatest(count(DISTINCT upper(currency)) - 1, 0) FROM budget) AS one_currency,
        (SELECT sum(row_count) FROM bridge WHERE bucket IN ('no_area', 'unknown_area', 'no_budget'))
            AS report_loses_nothing,
        (SELECT row_count FROM bridge WHERE bucket = 'catalog_repeats') AS report_repeats_nothing
    FROM defects
)
SELECT check_name, failures, failures = 0 AS passed
FROM (
    UNPIVOT (SELECT coalesce(COLUMNS(*), 0)::BIGINT AS "\0" FROM counts)
    ON COLUMNS(*) INTO NAME check_name VALUE failures
)
