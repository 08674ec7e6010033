$timed,
days AS (
    SELECT meter_id, month_start, reading_day, count(*) AS readings, sum(usage_kwh) AS total_kwh
    FROM timed GROUP BY ALL
)
