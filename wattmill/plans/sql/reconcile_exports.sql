WITH $exported,
classes AS (
    SELECT file_id, line_number,
           CASE WHEN line.reading_ts IS NULL THEN 'untimed'
                WHEN count(kept.reading_id) = 0 THEN 'absent'
                WHEN bool_or(abs(kept.usage_kwh - line.usage_kwh) <= 1e-6
                             OR kept.usage_kwh IS NULL AND line.usage_kwh IS NULL) THEN 'matching'
                ELSE 'differing' END AS class
    FROM exported line
    LEFT JOIN energy_readings kept ON kept.meter_id = line.meter_id AND kept.reading_ts = line.reading_ts
    GROUP BY file_id, line_number, line.reading_ts
)
SELECT file_id, meter_id,
       count(class) AS line_count,
       count(*) FILTER (class = 'untimed') AS untimed_lines,
       count(*) FILTER (class = 'absent') AS absent_lines,
       count(*) FILTER (class = 'matching') AS matching_lines,
       count(*) FILTER (class = 'differing') AS differing_lines
FROM sound_files LEFT JOIN classes USING (file_id)
GROUP BY ALL
