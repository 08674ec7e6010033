WITH $exported
SELECT plant_id,
       reading_ts::DATE AS reading_day,
       CASE WHEN hour(reading_ts) BETWEEN 6 AND 13 THEN 'Turno A'
            WHEN hour(reading_ts) BETWEEN 14 AND 21 THEN 'Turno B'
            ELSE 'Turno C' END AS shift_name,
       count(*) AS readings,
       sum(usage_kwh) AS total_kwh,
       max(usage_kwh) AS peak_kwh,
       sum(co2tco2) AS co2_tonnes,
       avg(lagging_current_power_factor) / 100 AS avg_power_factor,
       count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target,
       count(*) FILTER (usage_kwh > 480) AS readings_above_limit
FROM exported
WHERE reading_ts IS NOT NULL
GROUP BY ALL
