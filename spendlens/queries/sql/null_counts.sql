SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) AS "nulls_\0" FROM expenses_raw
