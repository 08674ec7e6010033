$csv_headers,
cells AS (
    SELECT file_id, line_number, column_position, name, fields[column_position] AS field
    FROM csv_lines JOIN csv_headers USING (file_id)
    WHERE line_number > 1
),
$read_cells,
sound_files AS (
    SELECT * FROM csv_exports
    WHERE file_id IN (
              SELECT file_id FROM csv_headers GROUP BY file_id
              HAVING count(*) = count(DISTINCT nullif(name, ''))
                 AND list_has_all(list(name), ['date', 'usage_kwh', 'lagging_current_power_factor', 'co2tco2',
                                               'week_status', 'day_of_week', 'load_type']))
      AND file_id IN (
              SELECT file_id FROM csv_lines GROUP BY file_id
              HAVING max(len(fields)) = max(len(fields)) FILTER (line_number = 1))
      AND file_id NOT IN (
              SELECT file_id FROM read_cells
              WHERE NOT missing AND (name = 'date' AND as_time IS NULL
                    OR name IN ('usage_kwh', 'lagging_current_power_factor', 'co2tco2') AND as_number IS NULL))
)
