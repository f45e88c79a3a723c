-- Ledger rows and distinct deliveries, with their dates and amounts read.
WITH texts AS (
    SELECT *,
        regexp_replace(translate(amount_raw, '$,', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS number,
        regexp_split_to_array(date_raw, '[-/]') AS part,
        ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'] AS english,
        CASE
            WHEN regexp_full_match(date_raw, '\d{4}-\d\d?-\d\d?') THEN 'iso'
            WHEN regexp_full_match(date_raw, '\d\d?/\d\d?/\d{4}') THEN 'numeric'
            WHEN regexp_full_match(date_raw, '\d\d?/[A-Za-z]{3}/\d{4}') THEN 'named'
            WHEN regexp_full_match(date_raw, '\d\d?-[A-Za-z]{3}-\d\d|\d\d?/\d\d?/\d\d') THEN 'short'
        END AS shape
    FROM (SELECT * FROM expenses_raw UNION ALL BY NAME SELECT DISTINCT * FROM expense_feed)
), parts AS (
    SELECT *,
        TRY_CAST(part[if(shape = 'iso', 1, 3)] AS INT) AS y,
        coalesce(
            TRY_CAST(part[2] AS INT),
            list_position(english, lower(part[2])),
            CASE WHEN shape = 'named' THEN
                CASE part[2] WHEN 'Ene' THEN 1 WHEN 'Abr' THEN 4 WHEN 'Ago' THEN 8 WHEN 'Dic' THEN 12 END
            END
        ) AS m,
        TRY_CAST(part[if(shape = 'iso', 3, 1)] AS INT) AS d
    FROM texts
)
SELECT * EXCLUDE (number, part, english, shape, y, m, d),
    CASE WHEN shape <> 'short' AND y > 0 THEN try(make_date(y, m, d)) END AS expense_date,
    CASE WHEN expense_date IS NOT NULL THEN shape END AS date_format,
    CASE WHEN shape = 'short' THEN try(make_date(y + if(y < 70, 2000, 1900), m, d)) END AS short_date,
    CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(number AS DECIMAL(15, 2)) END AS amount,
    quarter(expense_date)::INT AS quarter,
    month(expense_date)::INT AS month_num
FROM parts
