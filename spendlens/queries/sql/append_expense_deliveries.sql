SELECT (SELECT count(*) FROM expenses_raw) + row_number() OVER (ORDER BY sent_at, delivery_id) AS expense_uid,
    delivery_id, expense_id, date_raw, expense_date, area_id, area_label,
    if(regexp_full_match(coalesce(cost_center, ''), ' *'), '9999-Desconocido', cost_center) AS cost_center,
    coalesce(expense_type, 'Sin Clasificar') AS expense_type, vendor, amount_raw, amount,
    coalesce(nullif(approver, 'Pending'), 'Pendiente de Aprobación') AS approver
FROM {typed_feed}
