SELECT * FROM {clean_values} WHERE expense_date IS NOT NULL AND amount IS NOT NULL
