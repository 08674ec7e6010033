SELECT meter_id, reading_id, reading_ts, usage_kwh, lagging_current_power_factor,
       max(received_at) OVER (PARTITION BY meter_id) AS last_heard_at,
       last_heard_at + INTERVAL 24 HOUR < max(received_at) OVER () AS is_silent
FROM energy_readings
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts DESC NULLS LAST, received_at DESC,
    reading_id DESC) = 1
