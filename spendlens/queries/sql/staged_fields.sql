-- Every staged data line with its values as a list; a null list if its quoting is broken.
WITH RECURSIVE data_lines AS (
    SELECT * FROM (
        SELECT 'areas' AS table_name, * FROM csv_areas
        UNION ALL SELECT 'expenses_raw', * FROM csv_expenses
        UNION ALL SELECT 'budget', * FROM csv_budget
    )
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '[ \t]*')
), peeled AS (
    SELECT table_name, file_name, line_no, line_text || ',' AS rest, []::VARCHAR[] AS texts FROM data_lines
    UNION ALL
    SELECT table_name, file_name, line_no, substr(rest, length(head) + 1),
        list_append(texts, regexp_replace(head, '^[ \t]+|[ \t]*,$', '', 'g'))
    FROM (SELECT *, regexp_extract(rest, '^[ \t]*("([^"]|"")*"[ \t]*|[^", \t][^,]*|),') AS head FROM peeled)
    WHERE head <> ''
)
SELECT data_lines.*,
    [nullif(nullif(nullif(value, 'NULL'), 'null'), '')
        FOR value IN [if(text LIKE '"%', replace(substr(text, 2, length(text) - 2), '""', '"'), text) FOR text IN texts]
    ] AS f
FROM data_lines LEFT JOIN (FROM peeled WHERE rest = '') USING (table_name, file_name, line_no)
