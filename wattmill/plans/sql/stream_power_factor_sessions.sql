WITH $timed,
low AS (
    SELECT meter_id, reading_ts, min(lagging_current_power_factor) AS factor,
           reading_ts > lag(reading_ts) OVER (PARTITION BY meter_id ORDER BY reading_ts) + INTERVAL 15 MINUTE AS breaks
    FROM timed WHERE lagging_current_power_factor < 92 GROUP BY meter_id, reading_ts
)
SELECT meter_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) / 4 AS hours_off_target,
       min(factor) AS min_power_factor
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY meter_id ORDER BY reading_ts) AS spell FROM low)
GROUP BY meter_id, spell
HAVING count(*) >= 4
