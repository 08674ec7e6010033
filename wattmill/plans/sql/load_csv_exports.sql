WITH $exported
SELECT * EXCLUDE (delivered_at, line_number) FROM exported
