WITH RECURSIVE pairs AS (
    SELECT DISTINCT expense_id AS a, min(expense_id) OVER (
        PARTITION BY date_raw, area_id, area_label, cost_center, expense_type, vendor, amount_raw, approver
    ) AS b
    FROM {fill_blank}
    QUALIFY a <> b
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reached(expense_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON expense_id = a WHERE origin < b
)
SELECT expense_id, cluster_id, count(*) OVER same AS id_count, (sum(uses) OVER same)::BIGINT AS row_count
FROM (SELECT expense_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
JOIN (SELECT expense_id, count(*) AS uses FROM expenses_raw GROUP BY ALL) USING (expense_id)
WINDOW same AS (PARTITION BY cluster_id)
