WITH $current_readings,
high AS (
    SELECT *, reading_ts > lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) + INTERVAL 15 MINUTE
           AS breaks
    FROM current_readings WHERE usage_kwh > 480
)
SELECT meter_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings,
       max(usage_kwh) AS peak_kwh, sum(usage_kwh - 480) AS excess_kwh
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS episode FROM high)
GROUP BY meter_id, episode
