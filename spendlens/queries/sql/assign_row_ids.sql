SELECT row_number() OVER (ORDER BY expense_id, expense_date NULLS LAST) AS expense_uid, expense_id, expense_date
FROM {typed_ledger}
