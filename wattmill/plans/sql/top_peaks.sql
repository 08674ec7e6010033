WITH $current_readings
SELECT plant_id, month_start,
       (row_number() OVER (PARTITION BY plant_id, month_start ORDER BY usage_kwh DESC, reading_ts, meter_id))::INTEGER
           AS peak_rank,
       meter_id, reading_ts, usage_kwh, load_type
FROM current_readings
WHERE usage_kwh IS NOT NULL
QUALIFY peak_rank <= 10
