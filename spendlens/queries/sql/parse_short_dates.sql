SELECT expense_id, date_raw, short_date FROM {typed_ledger}
