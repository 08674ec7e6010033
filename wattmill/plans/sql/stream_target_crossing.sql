WITH $timed,
running AS (
    SELECT meter_id, reading_day, reading_ts AS crossed_at,
           sum(usage_kwh) OVER (PARTITION BY meter_id, reading_day ORDER BY reading_ts) AS kwh_at_crossing,
           sum(usage_kwh) OVER (PARTITION BY meter_id, reading_day) AS total_kwh
    FROM (SELECT DISTINCT * FROM timed WHERE usage_kwh IS NOT NULL)
)
SELECT * FROM running
WHERE round(kwh_at_crossing, 6) > 980
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_day ORDER BY crossed_at) = 1
