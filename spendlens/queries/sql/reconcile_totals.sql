SELECT *, (coalesce(direct_total, 0) - coalesce(reported_total, 0))::DECIMAL(25, 2) AS difference
FROM (
    SELECT (SELECT sum(amount) FROM {typed_ledger} WHERE quarter IS NOT NULL)::DECIMAL(25, 2) AS direct_total,
        (SELECT sum(total_actual) FROM {quarterly_variance})::DECIMAL(25, 2) AS reported_total
)
