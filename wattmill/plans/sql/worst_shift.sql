WITH $timed,
$shifts
SELECT meter_id, reading_day, shift_name, avg(usage_kwh) AS avg_kwh, target_kwh, avg_kwh / target_kwh AS target_ratio
FROM timed LEFT JOIN shifts USING (shift_name)
GROUP BY meter_id, reading_day, shift_name, target_kwh
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_day
                           ORDER BY round(target_ratio, 9) DESC NULLS LAST, shift_name NULLS LAST) = 1
