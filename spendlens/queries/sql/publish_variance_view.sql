WITH patched AS {patch_budget}
FROM (WITH budget AS (FROM patched) FROM {quarterly_variance})
