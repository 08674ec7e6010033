SELECT 'peak' AS rule_name, reading_id, meter_id, reading_ts, usage_kwh AS measured, 480::DOUBLE AS threshold
FROM energy_readings WHERE usage_kwh > 480
UNION ALL
SELECT 'low_power_factor', reading_id, meter_id, reading_ts, lagging_current_power_factor, 92
FROM energy_readings WHERE lagging_current_power_factor < 92
