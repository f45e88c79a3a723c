SELECT DISTINCT quarter FROM {quarterly_variance} ORDER BY quarter
