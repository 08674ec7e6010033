WITH $fact,
minutes AS (
    SELECT range::INTEGER AS time_key, TIMESTAMP '2000-01-01' + to_minutes(range) AS moment FROM range(1440)
)
SELECT time_key, hour(moment)::INTEGER AS hour, minute(moment)::INTEGER AS minute,
       strftime(moment, '%H:%M:%S') AS full_time,
       shift_name, shift_period, coalesce(readings, 0) AS readings
FROM minutes
JOIN shifts ON shift_name = ['Turno A', 'Turno B', 'Turno C'][hour(moment - INTERVAL 6 HOUR) // 8 + 1]
LEFT JOIN (SELECT time_key, count(*) AS readings FROM fact GROUP BY ALL) USING (time_key)
