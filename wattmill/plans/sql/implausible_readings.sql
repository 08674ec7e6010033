WITH checked AS (
    SELECT meter_id, reading_ts,
           usage_kwh < 0 AS negative_usage,
           co2tco2 < 0 AS negative_co2,
           usage_kwh = 0 AND co2tco2 > 0 AS co2_without_usage,
           lagging_current_power_factor NOT BETWEEN 0 AND 100 AS power_factor_out_of_range,
           received_at < reading_ts AS received_before_taken,
           week_status = 'Weekday' AND isodow(reading_ts) > 5 OR week_status = 'Weekend' AND isodow(reading_ts) < 6
               AS wrong_week_status
    FROM energy_readings
)
SELECT meter_id, check_name, count(*) AS readings, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM checked UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (meter_id, reading_ts))))
WHERE failed
GROUP BY ALL
