WITH $days
SELECT meter_id, reading_day, readings, total_kwh FROM days
