WITH raw AS (
    SELECT date_raw, amount_raw, cost_center, expense_type, approver FROM expenses_raw
), cleaned AS (
    SELECT expense_date AS date_raw, amount AS amount_raw, cost_center, expense_type, approver FROM {clean_values}
), earlier AS (
    UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM raw) ON COLUMNS(*)
), later AS (
    UNPIVOT (SELECT [count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM cleaned) ON COLUMNS(*)
)
SELECT name AS column_name,
    earlier.value[1] AS nulls_before, later.value[1] AS nulls_after,
    earlier.value[2] AS distinct_before, later.value[2] AS distinct_after
FROM earlier JOIN later USING (name)
