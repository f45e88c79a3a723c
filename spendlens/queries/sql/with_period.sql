SELECT expense_id, date_raw, expense_date, quarter, month_num FROM {typed_ledger}
