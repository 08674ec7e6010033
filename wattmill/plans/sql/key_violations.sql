SELECT meter_id, reading_ts, if(reading_ts IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count, count(DISTINCT reading_id) AS distinct_ids
FROM energy_readings
GROUP BY meter_id, reading_ts
HAVING reading_ts IS NULL OR count(*) > 1
