WITH versions AS (
    SELECT area_id, month_num, 0 AS version_no, NULL AS patch_id, month_budget AS budget_amount, NULL AS valid_from
    FROM {month_budgets}
    UNION ALL
    SELECT area_id, month_num, (row_number() OVER (PARTITION BY area_id, month_num ORDER BY entered_at, patch_id))::INT,
        patch_id, budget_amount, entered_at
    FROM {keyed_patches}
)
SELECT *, lead(valid_from) OVER in_order AS valid_to, lead(version_no) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY area_id, month_num ORDER BY version_no)
