SELECT * FROM (
    SELECT expense_id, area_id, date_raw, amount_raw, expense_date IS NULL AS no_date, amount IS NULL AS no_amount,
        (amount < 0) IS TRUE AS negative, (area_id IN (SELECT area_id FROM areas)) IS NOT TRUE AS bad_area
    FROM {typed_ledger}
)
WHERE no_date OR no_amount OR negative OR bad_area
