SELECT * REPLACE (coalesce(nullif(approver, 'Pending'), 'Pendiente de Aprobación') AS approver) FROM expenses_raw
