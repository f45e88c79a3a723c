SELECT area_name, quarter, coalesce(expense_type, 'Sin Clasificar') AS expense_type,
    sum(amount)::DECIMAL(25, 2) AS total_actual
FROM {typed_ledger} JOIN areas USING (area_id)
WHERE quarter IS NOT NULL
GROUP BY ALL
