SELECT unparsed_count FROM {cleaning_checks}
