WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY reading_ts NULLS LAST, reading_id) AS n,
           greatest(count(*) OVER (PARTITION BY meter_id) - 5, 0) AS before_tail
    FROM energy_readings
)
SELECT meter_id, 'head' AS side, n::INTEGER AS place, reading_id, reading_ts, usage_kwh FROM numbered WHERE n <= 5
UNION ALL
SELECT meter_id, 'tail', (n - before_tail)::INTEGER, reading_id, reading_ts, usage_kwh FROM numbered
WHERE n > before_tail
