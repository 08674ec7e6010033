$timed,
$shifts,
fact AS (
    SELECT timed.*, (hour(reading_ts) * 60 + minute(reading_ts))::INTEGER AS time_key, shift_period
    FROM timed LEFT JOIN shifts USING (shift_name)
    UNION ALL BY NAME
    SELECT * FROM energy_readings WHERE reading_ts IS NULL
)
