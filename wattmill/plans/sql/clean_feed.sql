WITH $clean_records
SELECT * EXCLUDE (arrived_at) FROM clean_records
