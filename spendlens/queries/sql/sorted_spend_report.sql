SELECT row_number() OVER (ORDER BY area_name NULLS LAST, quarter, total_actual DESC NULLS LAST, expense_type)
    AS report_line, *
FROM {spend_by_type}
