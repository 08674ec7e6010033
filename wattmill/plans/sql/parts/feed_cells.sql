cells AS (
    SELECT record_id, meter_id, plant_id, arrived_at,
           unnest(['date_text', 'usage_text', 'power_factor_text', 'co2_text', 'week_status', 'day_of_week',
               'load_type']) AS name,
           unnest([date_text, usage_text, power_factor_text, co2_text, week_status, day_of_week, load_type]) AS field
    FROM (SELECT DISTINCT * FROM meter_feed)
),
$read_cells,
feed_cells AS (
    SELECT *, NOT missing AND CASE WHEN name = 'date_text' THEN as_time IS NULL
                                   ELSE ends_with(name, '_text') AND as_number IS NULL END AS unreadable
    FROM read_cells
)
