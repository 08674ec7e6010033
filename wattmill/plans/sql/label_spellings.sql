WITH cells AS (
    SELECT unnest(['week_status', 'day_of_week', 'load_type']) AS name,
           unnest([week_status, day_of_week, load_type]) AS field
    FROM meter_feed
),
$read_cells
SELECT name AS column_name, field AS raw_value, as_label AS clean_value, count(*) AS records
FROM read_cells WHERE field IS DISTINCT FROM as_label GROUP BY ALL
