WITH $exported,
$days,
reloaded AS (
    SELECT * FROM (
        SELECT meter_id, reading_ts::DATE AS reading_day, file_id, delivered_at, count(*) AS readings,
               sum(usage_kwh) AS total_kwh
        FROM exported WHERE reading_ts IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_day ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT meter_id, reading_day, file_id AS source_file_id, readings, total_kwh FROM reloaded
UNION ALL
SELECT meter_id, reading_day, NULL, readings, total_kwh FROM days ANTI JOIN reloaded USING (meter_id, reading_day)
