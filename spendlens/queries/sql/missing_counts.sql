SELECT missing_cost_center, missing_expense_type, missing_approver FROM {cleaning_checks}
