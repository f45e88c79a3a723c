SELECT column_name, regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, count(*) FILTER (parsed) AS parsed_count
FROM (
    SELECT unnest(['date_raw', 'amount_raw']) AS column_name, unnest([date_raw, amount_raw]) AS text,
        unnest([expense_date IS NOT NULL, amount IS NOT NULL]) AS parsed
    FROM {typed_ledger}
)
GROUP BY ALL
