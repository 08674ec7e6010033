WITH $timed
SELECT meter_id, interval_start + INTERVAL 15 MINUTE AS gap_start,
       lead(interval_start) OVER (PARTITION BY meter_id ORDER BY interval_start) AS gap_end,
       date_diff('minute', gap_start, gap_end) // 15 AS missing_intervals
FROM timed
QUALIFY missing_intervals > 0
