SELECT meter_id, count(*) AS readings, count(*) - count(*) FILTER (dayname(reading_ts) = day_of_week) AS mismatches
FROM energy_readings GROUP BY meter_id
