WITH found AS (
    SELECT unnest(['week_status', 'day_of_week', 'load_type']) AS column_name,
           unnest([week_status, day_of_week, load_type]) AS label_value, reading_ts
    FROM energy_readings
)
SELECT column_name, label_value, count(*) AS readings, min(reading_ts) AS first_ts,
       (row_number() OVER (PARTITION BY column_name ORDER BY min(reading_ts) NULLS LAST,
           label_value NULLS LAST))::INTEGER
           AS appearance
FROM found GROUP BY column_name, label_value
