WITH $current_readings
SELECT meter_id, reading_ts, reading_id, usage_kwh, lagging_current_power_factor, co2tco2, received_at, versions
FROM current_readings
JOIN (SELECT meter_id, reading_ts, count(DISTINCT reading_id) AS versions FROM timed GROUP BY ALL)
    USING (meter_id, reading_ts)
