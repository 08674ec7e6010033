WITH $days,
months AS (
    SELECT meter_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days GROUP BY meter_id
)
SELECT meter_id, month_start, count(reading_day) AS days_with_readings,
       if(year(month_start) = 2018, day(last_day(month_start)), 0) AS calendar_days,
       days_with_readings * 980::DOUBLE AS dynamic_target_kwh, calendar_days * 980::DOUBLE AS calendar_target_kwh
FROM months LEFT JOIN days USING (meter_id, month_start)
GROUP BY meter_id, month_start
