SELECT area_id, month_num, sum(amount) AS month_actual FROM {typed_ledger} GROUP BY ALL
