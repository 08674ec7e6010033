WITH $timed,
measured AS (
    SELECT meter_id, interval_start, usage_kwh FROM timed
    WHERE usage_kwh IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, interval_start ORDER BY received_at DESC, reading_id DESC) = 1
),
grid AS (
    SELECT meter_id, unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 15 MINUTE))
           AS interval_start
    FROM measured GROUP BY meter_id
),
framed AS (
    SELECT grid.*, earlier.usage_kwh AS from_kwh, later.usage_kwh AS to_kwh,
           date_diff('minute', earlier.interval_start, grid.interval_start) AS gone,
           date_diff('minute', earlier.interval_start, later.interval_start) AS span
    FROM grid
    ASOF JOIN measured earlier ON earlier.meter_id = grid.meter_id AND earlier.interval_start <= grid.interval_start
    ASOF JOIN measured later ON later.meter_id = grid.meter_id AND later.interval_start >= grid.interval_start
)
SELECT meter_id, interval_start,
       CASE WHEN span = 0 THEN from_kwh WHEN span <= 75 THEN from_kwh + (to_kwh - from_kwh) * gone / span END
           AS usage_kwh,
       CASE WHEN span = 0 THEN 'measured' WHEN span <= 75 THEN 'estimated' ELSE 'missing' END AS origin
FROM framed
