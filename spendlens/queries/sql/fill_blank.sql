SELECT * REPLACE (
    if(regexp_full_match(coalesce(cost_center, ''), ' *'), '9999-Desconocido', cost_center) AS cost_center
)
FROM expenses_raw
