WITH $exported,
originals AS (
    SELECT file_id, first_value(file_id) OVER (PARTITION BY meter_id, csv_text ORDER BY delivered_at, file_id)
           AS original
    FROM sound_files
)
SELECT file_id,
       CASE WHEN original IS NULL THEN 'rejected' WHEN original = file_id THEN 'loaded' ELSE 'duplicate' END AS status,
       nullif(original, file_id) AS duplicate_of,
       CASE WHEN original = file_id THEN coalesce(lines, 0) ELSE 0 END AS rows_loaded
FROM csv_exports
LEFT JOIN originals USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS lines FROM exported GROUP BY file_id) USING (file_id)
