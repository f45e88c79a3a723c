SELECT expense_id, amount_raw, amount, amount_raw IS NOT NULL AND amount IS NULL AS failed FROM {typed_ledger}
