SELECT failed_count FROM {cleaning_checks}
