SELECT quarter(short_date)::INT AS quarter, count(*) AS row_count FROM {parse_short_dates} GROUP BY ALL
