SELECT * EXCLUDE (seq, stamp) FROM poll_records
