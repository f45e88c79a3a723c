SELECT * EXCLUDE (table_name) FROM {column_figures} WHERE table_name = 'budget'
