WITH patched AS {patch_budget}
SELECT report_name, row_count, actual::DECIMAL(25, 2) AS total_actual, approved::DECIMAL(25, 2) AS total_budget
FROM (
    WITH budget AS (FROM patched)
    SELECT 'quarterly_variance', count(*), sum(total_actual), sum(total_budget) FROM {quarterly_variance}
    UNION ALL SELECT 'top_overspend', count(*), sum(total_actual), sum(total_budget) FROM {top_overspend}
    UNION ALL SELECT 'company_variance', count(*), sum(total_actual), sum(total_budget) FROM {company_variance}
    UNION ALL SELECT 'spend_by_type', count(*), sum(total_actual), NULL FROM {spend_by_type}
) AS reports(report_name, row_count, actual, approved)
