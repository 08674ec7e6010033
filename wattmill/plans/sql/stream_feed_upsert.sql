WITH $clean_records
SELECT meter_id, reading_ts, record_id, arrived_at, usage_kwh, lagging_current_power_factor, co2tco2
FROM clean_records
WHERE reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY arrived_at DESC, record_id DESC) = 1
