WITH $timed
SELECT timed.plant_id, process_area, month_start,
       count(lagging_current_power_factor) AS readings_with_factor,
       avg(lagging_current_power_factor) / 100 AS avg_power_factor,
       sum(lagging_current_power_factor * usage_kwh) FILTER (usage_kwh > 0)
           / sum(usage_kwh) FILTER (usage_kwh > 0 AND lagging_current_power_factor IS NOT NULL) / 100
               AS weighted_power_factor
FROM timed LEFT JOIN meters USING (meter_id)
GROUP BY ALL
