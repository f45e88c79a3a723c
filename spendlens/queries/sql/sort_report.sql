FROM {quarterly_variance} ORDER BY area_name NULLS LAST, quarter
