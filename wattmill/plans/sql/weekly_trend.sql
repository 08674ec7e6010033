WITH $meter_calendar
SELECT meter_id, reading_day AS anchor_day, total_kwh,
       count(total_kwh) OVER seven_days AS days_in_window, avg(total_kwh) OVER seven_days AS weekly_trend_kwh
FROM meter_calendar LEFT JOIN days USING (meter_id, reading_day)
WINDOW seven_days AS (PARTITION BY meter_id ORDER BY reading_day ROWS 6 PRECEDING)
