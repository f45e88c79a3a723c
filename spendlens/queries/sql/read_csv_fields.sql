SELECT file_name, line_no, f IS NOT NULL AS well_formed,
    f[1] AS expense_id, f[2] AS date_raw, f[3] AS area_id, f[4] AS area_label, f[5] AS cost_center,
    f[6] AS expense_type, f[7] AS vendor, f[8] AS amount_raw, f[9] AS approver
FROM (SELECT * REPLACE (if(len(f) = 9, f, NULL) AS f) FROM {staged_fields} WHERE table_name = 'expenses_raw')
