SELECT * FROM {typed_expenses} WHERE delivery_id IS NOT NULL
