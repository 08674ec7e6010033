WITH $timed,
$shifts
SELECT meter_id, month_start, shift_name, count(*) AS readings, sum(usage_kwh) AS total_kwh, avg(usage_kwh) AS avg_kwh,
       target_kwh, avg_kwh / target_kwh AS target_ratio
FROM timed LEFT JOIN shifts USING (shift_name)
GROUP BY meter_id, month_start, shift_name, target_kwh
