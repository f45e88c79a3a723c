FROM {keyed_patches}
QUALIFY row_number() OVER (PARTITION BY area_id, month_num ORDER BY entered_at DESC, patch_id DESC) = 1
