FROM {patch_budget}
