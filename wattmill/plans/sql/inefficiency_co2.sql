WITH $timed
SELECT plant_id, month_start, load_type, count(*) FILTER (lagging_current_power_factor < 92) AS low_readings,
       low_readings / 4 AS hours_off_target, hours_off_target * 0.03 AS inefficiency_co2
FROM timed GROUP BY plant_id, month_start, load_type
