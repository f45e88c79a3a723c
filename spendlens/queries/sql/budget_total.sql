SELECT sum(budget_amount)::DECIMAL(25, 2) AS total_budget FROM budget
