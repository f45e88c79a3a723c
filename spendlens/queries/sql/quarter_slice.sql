SELECT * FROM {quarterly_variance} WHERE quarter = 4
