WITH $sound_files
SELECT file_id, column_position, csv_headers.name AS column_name,
       CASE WHEN count(line_number) = 0 THEN 'string'
            WHEN bool_and(coalesce(regexp_full_match(field, ' *[+-]?\d+ *'), false)
                          AND TRY_CAST(trim(field) AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(missing OR as_number IS NOT NULL) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (missing) AS missing_fields
FROM csv_headers SEMI JOIN sound_files USING (file_id) LEFT JOIN read_cells USING (file_id, column_position)
GROUP BY ALL
