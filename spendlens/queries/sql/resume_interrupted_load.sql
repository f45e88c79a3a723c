SELECT file_name, count(line_no) - count(reject_reason) AS rows_loaded, count(reject_reason) AS rows_rejected,
    min(line_no) FILTER (reject_reason IS NOT NULL) AS first_error_line
FROM (SELECT DISTINCT file_name FROM csv_expenses)
LEFT JOIN (FROM {judged_lines} WHERE table_name = 'expenses_raw') USING (file_name)
GROUP BY ALL
