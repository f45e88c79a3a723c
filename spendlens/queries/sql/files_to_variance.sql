WITH expenses_raw AS {load_expense_files}, budget AS {load_budget_files}, areas AS {load_area_files}
SELECT * FROM {quarterly_variance}
