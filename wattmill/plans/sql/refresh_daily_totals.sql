WITH $timed,
loads AS (
    SELECT meter_id, reading_day, received_at::DATE AS load_day, count(*) AS added_readings, sum(usage_kwh) AS added_kwh
    FROM timed GROUP BY ALL
)
SELECT meter_id, reading_day, load_day, (row_number() OVER so_far)::INTEGER AS revision, added_readings,
       (sum(added_readings) OVER so_far)::BIGINT AS readings, sum(added_kwh) OVER so_far AS total_kwh
FROM loads
WINDOW so_far AS (PARTITION BY meter_id, reading_day ORDER BY load_day)
