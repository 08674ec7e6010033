WITH $fact
SELECT reading_id, meter_id, plant_id, reading_ts, usage_kwh, lagging_current_power_factor, co2tco2,
       week_status, day_of_week, load_type, received_at, time_key, shift_name, shift_period
FROM fact
