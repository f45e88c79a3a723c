FROM budget
UNION ALL
SELECT * EXCLUDE (patch_id, entered_at)
FROM {keyed_patches} ANTI JOIN budget USING (area_id, month_num)
QUALIFY row_number() OVER (PARTITION BY area_id, month_num ORDER BY entered_at, patch_id) = 1
