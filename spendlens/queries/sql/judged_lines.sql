-- Every staged data line with the first rule that it breaks, if any.
WITH lines AS (
    SELECT *,
        CASE table_name
            WHEN 'areas' THEN [10, 100, 150, 20, 200, 5]
            WHEN 'budget' THEN [10, 100, 20, NULL, NULL, 5]
            ELSE [NULL, 20, 10, 100, 30, 80, 150, 30, 100]
        END AS widths,
        if(regexp_full_match(f[1], ' *[+-]?\d+ *'), TRY_CAST(f[1] AS BIGINT), NULL) AS expense_id,
        if(regexp_full_match(f[4], ' *[+-]?0*\d\d? *'), TRY_CAST(f[4] AS INT), NULL) AS month_num,
        if(regexp_full_match(f[5], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
            TRY_CAST(f[5] AS DECIMAL(15, 2)), NULL) AS budget_amount
    FROM {staged_fields}
)
SELECT *,
    CASE
        WHEN len(f) IS DISTINCT FROM len(widths) THEN 'malformed'
        WHEN table_name <> 'budget' AND f[1] IS NULL THEN 'missing_required'
        WHEN table_name = 'expenses_raw' AND expense_id IS NULL THEN 'bad_number'
        WHEN table_name = 'budget' AND f[4] IS NOT NULL AND month_num IS NULL THEN 'bad_number'
        WHEN table_name = 'budget' AND f[5] IS NOT NULL AND budget_amount IS NULL THEN 'bad_number'
        WHEN list_bool_or([length(f[i]) > widths[i] FOR i IN range(1, 10)]) THEN 'too_long'
    END AS reject_reason
FROM lines
