$timed,
current_readings AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY received_at DESC, reading_id DESC) = 1
)
