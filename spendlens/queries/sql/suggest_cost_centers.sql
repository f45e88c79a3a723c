WITH known AS (
    FROM expenses_raw WHERE regexp_matches(cost_center, '[^ ]')
), by_type AS (
    SELECT area_id, expense_type, cost_center AS of_type FROM known GROUP BY area_id, expense_type, cost_center
    QUALIFY row_number() OVER (PARTITION BY area_id, expense_type ORDER BY count(*) DESC, cost_center) = 1
), by_area AS (
    SELECT area_id, cost_center AS of_area FROM known GROUP BY area_id, cost_center
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, cost_center) = 1
), by_catalog AS (
    SELECT area_id, min(main_cost_center) AS of_catalog
    FROM areas
    WHERE regexp_matches(main_cost_center, '[^ ]')
    GROUP BY ALL
)
SELECT expense_id, area_id, expense_type,
    coalesce(of_type, of_area, of_catalog, '9999-Desconocido') AS suggested_cost_center,
    CASE
        WHEN of_type IS NOT NULL THEN 'area_and_type'
        WHEN of_area IS NOT NULL THEN 'area'
        WHEN of_catalog IS NOT NULL THEN 'catalog'
        ELSE 'none'
    END AS basis
FROM expenses_raw
LEFT JOIN by_type USING (area_id, expense_type)
LEFT JOIN by_area USING (area_id)
LEFT JOIN by_catalog USING (area_id)
WHERE regexp_full_match(coalesce(cost_center, ''), ' *')
