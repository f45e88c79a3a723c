SELECT table_name, count(line_no) - count(reject_reason) AS row_count, count(reject_reason) AS rejected_count
FROM (VALUES ('areas'), ('expenses_raw'), ('budget')) AS tables(table_name)
LEFT JOIN {judged_lines} USING (table_name)
GROUP BY ALL
