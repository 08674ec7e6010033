WITH $timed,
gaps AS (
    SELECT meter_id,
           (epoch_us(reading_ts) - epoch_us(lag(reading_ts)
               OVER (PARTITION BY meter_id ORDER BY reading_ts))) // 1000000
               AS gap_seconds
    FROM timed
)
SELECT gap_seconds, count(*) AS occurrences, count(DISTINCT meter_id) AS meters,
       (row_number() OVER (ORDER BY count(*) DESC, gap_seconds))::INTEGER AS frequency_rank
FROM gaps WHERE gap_seconds IS NOT NULL GROUP BY gap_seconds
