SELECT * EXCLUDE (delivery_id, sent_at) FROM {typed_expenses} WHERE delivery_id IS NULL
