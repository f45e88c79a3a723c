SELECT expense_id, count(*) AS row_count FROM expenses_raw GROUP BY ALL HAVING row_count >= 2
