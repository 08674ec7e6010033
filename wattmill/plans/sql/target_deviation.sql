WITH $days,
periods AS (
    SELECT 'all' AS period_name, * FROM days
    UNION ALL
    SELECT 'validation', * FROM days WHERE reading_day BETWEEN '2018-01-01' AND '2018-02-01'
)
SELECT meter_id, period_name, sum(total_kwh) AS total_kwh, count(*) AS days_with_readings,
       count(*) * 980::DOUBLE AS target_kwh, sum(total_kwh) - count(*) * 980 AS deviation_kwh
FROM periods GROUP BY meter_id, period_name
