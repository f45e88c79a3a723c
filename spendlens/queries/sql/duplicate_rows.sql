SELECT * EXCLUDE (expense_id), count(*) AS row_count FROM {fill_blank} GROUP BY ALL HAVING row_count >= 2
