WITH profiles AS (
    SELECT {'kind': typeof(min(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'total': count(*)} AS "\0"
    FROM energy_readings
)
SELECT column_name,
       CASE profile.kind WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(profile.kind) END
           AS data_type,
       profile.total - profile.filled AS null_count,
       profile.total AS row_count
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
