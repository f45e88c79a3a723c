SELECT negative_count FROM {cleaning_checks}
