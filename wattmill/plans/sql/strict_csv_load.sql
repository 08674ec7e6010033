WITH $exported,
headers AS (
    SELECT file_id, count(*) AS width,
           count(*) = count(DISTINCT nullif(name, ''))
           AND list_has_all(list(name), ['date', 'usage_kwh', 'lagging_current_power_factor', 'co2tco2',
                                         'week_status', 'day_of_week', 'load_type']) AS is_whole
    FROM csv_headers GROUP BY file_id
),
defects AS (
    SELECT file_id, NULL::BIGINT AS line_number, 0 AS precedence, 'empty' AS reason
    FROM csv_exports ANTI JOIN headers USING (file_id)
    UNION ALL
    SELECT file_id, 1, 1, 'header' FROM headers WHERE NOT is_whole
    UNION ALL
    SELECT file_id, line_number, 2, 'surplus_fields' FROM csv_lines JOIN headers USING (file_id)
    WHERE len(fields) > width
    UNION ALL
    SELECT file_id, line_number, 3, 'unreadable_time' FROM read_cells
    WHERE NOT missing AND name = 'date' AND as_time IS NULL
    UNION ALL
    SELECT file_id, line_number, 4, 'unreadable_number' FROM read_cells
    WHERE NOT missing AND name IN ('usage_kwh', 'lagging_current_power_factor', 'co2tco2') AND as_number IS NULL
),
stopped AS (
    SELECT meter_id, file_id AS failed_file_id, line_number AS failed_line, reason
    FROM defects JOIN csv_exports USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY delivered_at, file_id, line_number, precedence) = 1
),
replaced AS (
    SELECT meter_id FROM csv_exports EXCEPT SELECT meter_id FROM stopped
),
afterwards AS (
    SELECT meter_id, count(*) AS n, sum(usage_kwh) AS total_kwh
    FROM (
        SELECT meter_id, usage_kwh FROM exported SEMI JOIN replaced USING (meter_id)
        UNION ALL
        SELECT meter_id, usage_kwh FROM energy_readings ANTI JOIN replaced USING (meter_id)
    )
    GROUP BY meter_id
)
SELECT meter_id,
       CASE WHEN reason IS NOT NULL THEN 'stopped' WHEN meter_id IN (FROM replaced) THEN 'replaced' ELSE 'kept' END
           AS status,
       coalesce(n, 0) AS stored_rows, total_kwh, failed_file_id, failed_line, reason
FROM (SELECT meter_id FROM csv_exports UNION SELECT meter_id FROM energy_readings)
LEFT JOIN afterwards USING (meter_id)
LEFT JOIN stopped USING (meter_id)
