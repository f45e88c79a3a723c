SELECT count(DISTINCT COLUMNS(['area_id', 'month_name', 'currency'])) AS "distinct_\0" FROM budget
