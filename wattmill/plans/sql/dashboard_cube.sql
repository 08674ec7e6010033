WITH $timed
SELECT grouping(plant_id, month_start, shift_name, load_type)::INTEGER AS rolled_up,
       plant_id, month_start, shift_name, load_type,
       count(*) AS readings, count(DISTINCT (meter_id, reading_day)) AS meter_days,
       sum(usage_kwh) AS total_kwh, max(usage_kwh) AS peak_kwh,
       avg(lagging_current_power_factor) / 100 AS avg_power_factor, total_kwh / meter_days AS kwh_per_meter_day
FROM timed
GROUP BY CUBE (plant_id, month_start, shift_name, load_type)
HAVING count(*) > 0
