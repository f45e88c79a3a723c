WITH strays AS (
    SELECT area_id, area_label, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount
    FROM {typed_ledger} ANTI JOIN areas USING (area_id)
    GROUP BY ALL
), candidates AS (
    SELECT *,
        (SELECT list(DISTINCT a.area_id) FROM areas a WHERE upper(trim(a.area_id, ' ')) = upper(trim(s.area_id, ' ')))
            AS by_id,
        (SELECT list(DISTINCT a.area_id) FROM areas a WHERE upper(trim(area_name, ' ')) = upper(trim(area_label, ' ')))
            AS by_name
    FROM strays s
)
SELECT area_id, area_label, row_count, total_amount,
    CASE WHEN len(by_id) = 1 THEN by_id[1] WHEN len(by_name) = 1 THEN by_name[1] END AS suggested_area_id,
    CASE WHEN len(by_id) = 1 THEN 'id' WHEN len(by_name) = 1 THEN 'name' ELSE 'none' END AS basis
FROM candidates
