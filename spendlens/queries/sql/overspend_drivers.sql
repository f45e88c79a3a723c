SELECT area_id, quarter,
    (row_number() OVER (PARTITION BY area_id, quarter ORDER BY sum(amount) DESC, vendor NULLS LAST))::INT
        AS vendor_rank,
    vendor, sum(amount)::DECIMAL(25, 2) AS vendor_total, variance
FROM {typed_ledger} JOIN {area_quarter_variance} USING (area_id, quarter)
WHERE amount IS NOT NULL AND variance > 0
GROUP BY area_id, quarter, vendor, variance
QUALIFY vendor_rank <= 3
