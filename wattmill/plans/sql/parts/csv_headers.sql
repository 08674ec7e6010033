-- The fields of each line that is not empty; line 1 is the header.
csv_lines AS (
    SELECT file_id, line_number,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (
        SELECT file_id, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
        FROM (SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '\A\x{FEFF}', ''), '[^\r\n]+') AS lines
            FROM csv_exports)
    )
),
csv_headers AS (
    SELECT file_id, column_position, raw_name, CASE WHEN plain = 'weekstatus' THEN 'week_status' ELSE plain END AS name
    FROM (
        SELECT *,
               lower(regexp_replace(raw_name, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS stripped,
               regexp_replace(regexp_replace(translate(stripped, ' .', '__'), '[^a-z0-9_]', '', 'g'), '_+', '_', 'g')
                   AS plain
        FROM (
            SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_position, unnest(fields) AS raw_name
            FROM csv_lines WHERE line_number = 1
        )
    )
)
