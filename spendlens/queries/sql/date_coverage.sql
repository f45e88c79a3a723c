SELECT min(short_date) AS min_date, max(short_date) AS max_date, (max_date - min_date)::INT AS coverage_days
FROM {parse_short_dates}
