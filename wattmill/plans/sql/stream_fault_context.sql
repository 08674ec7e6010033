SELECT fault_id, fault_log.meter_id, failed_at, count(reading_id) AS readings,
       count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target,
       max(usage_kwh) AS peak_kwh, avg(lagging_current_power_factor) / 100 AS avg_power_factor
FROM fault_log
LEFT JOIN (SELECT DISTINCT * FROM energy_readings) measured
       ON measured.meter_id = fault_log.meter_id AND reading_ts >= failed_at - INTERVAL 24 HOUR
           AND reading_ts < failed_at
GROUP BY ALL
