WITH $timed
SELECT plant_id, reading_day, count(*) AS readings, sum(usage_kwh) AS total_kwh, max(usage_kwh) AS peak_kwh,
       sum(co2tco2) AS co2_tonnes, count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target,
       count(*) FILTER (usage_kwh > 480) AS readings_above_limit
FROM (SELECT DISTINCT * FROM timed) GROUP BY ALL
