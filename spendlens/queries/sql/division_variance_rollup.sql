SELECT ['division_quarter', 'division', NULL, 'total'][1 + grouping(division, quarter)] AS grain, division, quarter,
    sum(actual)::DECIMAL(25, 2) AS total_actual, sum(approved)::DECIMAL(25, 2) AS total_budget,
    sum(actual - approved)::DECIMAL(25, 2) AS variance, count(*) FILTER (actual > approved) AS overspent_count
FROM (
    SELECT area_id, quarter, coalesce(total_actual, 0) AS actual, coalesce(total_budget, 0) AS approved
    FROM {area_quarter_variance}
)
JOIN (SELECT area_id, min(division) AS division FROM areas GROUP BY ALL) USING (area_id)
GROUP BY ROLLUP (division, quarter)
HAVING count(*) > 0
