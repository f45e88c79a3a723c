FROM budget WHERE (area_id, month_num) = ('A04', 8)
