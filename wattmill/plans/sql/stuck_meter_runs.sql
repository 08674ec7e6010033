WITH $current_readings,
marked AS (
    SELECT *, reading_ts > lag(reading_ts) OVER in_time + INTERVAL 15 MINUTE
              OR usage_kwh <> lag(usage_kwh) OVER in_time AS breaks
    FROM current_readings WHERE usage_kwh IS NOT NULL
    WINDOW in_time AS (PARTITION BY meter_id ORDER BY reading_ts)
)
SELECT meter_id, usage_kwh, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS run FROM marked)
WHERE usage_kwh <> 0
GROUP BY meter_id, usage_kwh, run
HAVING count(*) >= 8
