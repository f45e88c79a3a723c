SELECT table_name, file_name, line_no, line_text, reject_reason FROM {judged_lines} WHERE reject_reason IS NOT NULL
