FROM {quarterly_variance} QUALIFY quarter = min(quarter) OVER ()
