WITH $csv_headers
SELECT file_id, column_position, raw_name, name AS clean_name,
       CASE WHEN name = '' THEN 'empty' WHEN count(*) OVER (PARTITION BY file_id, name) > 1 THEN 'collision' END
           AS problem
FROM csv_headers
