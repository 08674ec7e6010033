$feed_cells,
clean_records AS (
    SELECT record_id, meter_id, plant_id,
           max(as_time) FILTER (name = 'date_text') AS reading_ts,
           max(as_number) FILTER (name = 'usage_text') AS usage_kwh,
           max(as_number) FILTER (name = 'power_factor_text') AS lagging_current_power_factor,
           max(as_number) FILTER (name = 'co2_text') AS co2tco2,
           max(as_label) FILTER (name = 'week_status') AS week_status,
           max(as_label) FILTER (name = 'day_of_week') AS day_of_week,
           max(as_label) FILTER (name = 'load_type') AS load_type,
           arrived_at
    FROM feed_cells GROUP BY ALL HAVING NOT bool_or(unreadable)
)
