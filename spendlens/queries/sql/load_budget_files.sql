SELECT file_name, line_no,
    f[1] AS area_id, f[2] AS area_name, f[3] AS month_name, month_num, budget_amount, f[6] AS currency
FROM {judged_lines}
WHERE table_name = 'budget' AND reject_reason IS NULL
