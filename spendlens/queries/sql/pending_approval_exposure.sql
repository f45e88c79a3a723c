SELECT area_id, quarter, count(*) FILTER (pending) AS pending_rows,
    coalesce(sum(amount) FILTER (pending), 0)::DECIMAL(25, 2) AS pending_amount,
    coalesce(sum(amount) FILTER (NOT pending), 0)::DECIMAL(25, 2) AS approved_amount,
    total_budget,
    (approved_amount <= total_budget AND approved_amount + pending_amount > total_budget) IS TRUE AS tips_over
FROM (SELECT *, approver IS NULL OR approver IN ('Pending', 'Pendiente de Aprobación') AS pending FROM {typed_ledger})
LEFT JOIN {budget_by_period} USING (area_id, quarter)
WHERE expense_date IS NOT NULL
GROUP BY area_id, quarter, total_budget
HAVING pending_rows > 0
