-- Readings that have a time, with the attributes that follow from it.
timed AS (
    SELECT *,
           reading_ts::DATE AS reading_day,
           date_trunc('month', reading_ts)::DATE AS month_start,
           time_bucket(INTERVAL 15 MINUTE, reading_ts) AS interval_start,
           CASE WHEN hour(reading_ts) BETWEEN 6 AND 13 THEN 'Turno A'
                WHEN hour(reading_ts) BETWEEN 14 AND 21 THEN 'Turno B'
                ELSE 'Turno C' END AS worked_shift,
           CASE WHEN reading_ts = date_trunc('minute', reading_ts) THEN worked_shift END AS shift_name
    FROM energy_readings
    WHERE reading_ts IS NOT NULL
)
