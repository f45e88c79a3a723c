SELECT coalesce(spent.area_id, approved.area_id) AS area_id, coalesce(spent.quarter, approved.quarter) AS quarter,
    coalesce(amount, 0)::DECIMAL(25, 2) AS total_actual, coalesce(total_budget, 0)::DECIMAL(25, 2) AS total_budget,
    (coalesce(amount, 0) - coalesce(total_budget, 0))::DECIMAL(25, 2) AS variance,
    CASE WHEN approved.quarter IS NULL THEN 'spend_only' WHEN spent.quarter IS NULL THEN 'budget_only' ELSE 'both' END
        AS coverage,
    (coalesce(spent.area_id, approved.area_id) IN (SELECT area_id FROM areas)) IS TRUE AS in_catalog
FROM (SELECT area_id, quarter, sum(amount) AS amount FROM {typed_ledger} WHERE quarter IS NOT NULL GROUP BY ALL)
    AS spent
FULL JOIN (FROM {budget_by_period} WHERE quarter BETWEEN 1 AND 4) AS approved
    ON spent.area_id IS NOT DISTINCT FROM approved.area_id AND spent.quarter = approved.quarter
