SELECT * EXCLUDE (seq) FROM poll_records
