count(*) AS readings,
       count(*) / 4 AS monitored_hours,
       sum(usage_kwh) AS total_kwh,
       min(usage_kwh) AS min_kwh,
       avg(usage_kwh) AS avg_kwh,
       max(usage_kwh) AS peak_kwh,
       sum(co2tco2) AS co2_tonnes,
       avg(lagging_current_power_factor) / 100 AS avg_power_factor,
       count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target,
       hours_off_target * 0.03 AS inefficiency_co2,
       1 - hours_off_target / readings AS performance_index,
       count(*) FILTER (usage_kwh > 480) AS readings_above_limit,
       total_kwh - 980 AS target_deviation,
       (total_kwh - 12500) * 0.007 AS financial_deviation
