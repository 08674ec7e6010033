SELECT row_number() OVER (ORDER BY reading_ts NULLS LAST, reading_id) - 1 AS row_index,
       reading_id, meter_id, reading_ts, usage_kwh
FROM energy_readings
