SELECT file_name, min(file_name) OVER same AS original_file, count(*) OVER same AS copies, len(content) AS line_count
FROM (SELECT file_name, list(line_text ORDER BY line_no) AS content FROM csv_expenses WHERE line_no <> 1 GROUP BY ALL)
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
