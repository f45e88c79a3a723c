SELECT delivery_id, feed.area_id, sent_at, feed.month_num, patch_id,
    if(patch_id IS NULL, month_budget, budget_amount)::DECIMAL(25, 2) AS budget_in_force
FROM {typed_feed} AS feed
LEFT JOIN {month_budgets} USING (area_id, month_num)
LEFT JOIN budget_patches AS patch
    ON patch.area_id = feed.area_id AND patch.month_num = feed.month_num AND entered_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY entered_at DESC, patch_id DESC) = 1
