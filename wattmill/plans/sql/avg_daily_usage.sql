WITH $days
SELECT meter_id, month_start, count(total_kwh) AS days_with_usage, avg(total_kwh) AS avg_daily_kwh FROM days
GROUP BY ALL
