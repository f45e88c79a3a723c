SELECT expense_id, date_raw, expense_date, date_format FROM {typed_ledger}
