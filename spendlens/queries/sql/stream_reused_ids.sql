SELECT expense_id, count(delivery_id) AS deliveries, count(*) - count(delivery_id) AS ledger_rows,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {typed_expenses}
GROUP BY ALL
HAVING deliveries >= 1 AND count(*) >= 2
