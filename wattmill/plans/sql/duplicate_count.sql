SELECT meter_id, count(*) AS readings,
       count(*) - count(DISTINCT (reading_ts, usage_kwh, lagging_current_power_factor, co2tco2, week_status,
           day_of_week, load_type))
           AS duplicates
FROM energy_readings GROUP BY meter_id
