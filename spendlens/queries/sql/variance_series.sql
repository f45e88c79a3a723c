SELECT area_name, variance FROM {quarterly_variance} WHERE quarter = 1
