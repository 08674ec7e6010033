$sound_files,
exported AS (
    SELECT file_id, meter_id, plant_id, delivered_at, line_number,
           max(as_time) FILTER (name = 'date') AS reading_ts,
           max(as_number) FILTER (name = 'usage_kwh') AS usage_kwh,
           max(as_number) FILTER (name = 'lagging_current_power_factor') AS lagging_current_power_factor,
           max(as_number) FILTER (name = 'co2tco2') AS co2tco2,
           max(as_label) FILTER (name = 'week_status') AS week_status,
           max(as_label) FILTER (name = 'day_of_week') AS day_of_week,
           max(as_label) FILTER (name = 'load_type') AS load_type
    FROM read_cells JOIN sound_files USING (file_id)
    GROUP BY ALL
)
