SELECT file_name, line_no,
    f[1] AS area_id, f[2] AS area_name, f[3] AS manager, f[4] AS main_cost_center, f[5] AS division,
    f[6] AS active
FROM {judged_lines}
WHERE table_name = 'areas' AND reject_reason IS NULL
