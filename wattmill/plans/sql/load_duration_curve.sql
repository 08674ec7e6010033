WITH $current_readings,
sorted AS (
    SELECT meter_id, list(usage_kwh ORDER BY usage_kwh DESC) AS usages,
           unnest(range(0, 101, 5))::INTEGER AS time_percent
    FROM current_readings WHERE usage_kwh IS NOT NULL GROUP BY meter_id
)
SELECT meter_id, time_percent, usages[greatest((time_percent * len(usages) + 99) // 100, 1)] AS usage_kwh FROM sorted
