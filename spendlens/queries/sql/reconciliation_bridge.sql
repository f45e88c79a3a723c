WITH placed AS (
    SELECT area_id, amount,
        CASE
            WHEN expense_date IS NULL THEN 'undated'
            WHEN area_id IS NULL THEN 'no_area'
            WHEN area_id NOT IN (SELECT area_id FROM areas) THEN 'unknown_area'
            WHEN months_present IS NULL THEN 'no_budget'
            ELSE 'reported'
        END AS bucket
    FROM {typed_ledger} LEFT JOIN {budget_by_period} USING (area_id, quarter)
), counted AS (
    SELECT bucket, amount, 1 AS present FROM placed
    UNION ALL
    SELECT 'catalog_repeats', amount, 1
    FROM placed JOIN (FROM areas QUALIFY row_number() OVER (PARTITION BY area_id) > 1) USING (area_id)
    WHERE bucket = 'reported'
)
SELECT bucket, count(present) AS row_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
FROM (SELECT unnest(['undated', 'no_area', 'unknown_area', 'no_budget', 'reported', 'catalog_repeats']) AS bucket)
LEFT JOIN counted USING (bucket)
GROUP BY ALL
