SELECT area_name, division, quarter, total_actual, total_budget, variance,
    (sign(variance) * sign(total_budget)
        * (((abs(variance) * 100)::HUGEINT * 20000 + (abs(total_budget) * 100)::HUGEINT)
            // nullif((abs(total_budget) * 200)::HUGEINT, 0)) * 0.01)::DECIMAL(25, 2) AS pct_variance
FROM {area_quarter_variance} JOIN areas USING (area_id)
