SELECT count(*) AS total_rows, min(amount) AS min_amount, max(amount) AS max_amount,
    (sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0)) * 0.01)
        ::DECIMAL(15, 2) AS avg_amount,
    round(stddev_samp(amount), 2) AS stddev_amount,
    quantile_cont(amount::DECIMAL(16, 3), 0.5) AS median_amount,
    count(*) FILTER (amount < 0) AS negative_count
FROM {typed_ledger}
