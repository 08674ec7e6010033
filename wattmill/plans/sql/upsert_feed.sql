WITH $clean_records,
versions AS (
    SELECT *, record_id AS source_id, true AS from_feed FROM clean_records
    UNION ALL BY NAME
    SELECT *, reading_id AS source_id, false AS from_feed, received_at AS arrived_at FROM energy_readings
)
SELECT meter_id, reading_ts, plant_id, usage_kwh, lagging_current_power_factor, co2tco2,
       week_status, day_of_week, load_type, source_id,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN bool_and(from_feed) OVER (PARTITION BY meter_id, reading_ts) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM versions
WHERE reading_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY from_feed DESC, arrived_at DESC,
    source_id DESC) = 1
