SELECT DISTINCT * FROM budget_patches WHERE area_id IS NOT NULL AND month_num IS NOT NULL
