WITH $timed,
daily AS (
    SELECT meter_id, reading_day, avg(lagging_current_power_factor) AS factor
    FROM timed WHERE lagging_current_power_factor IS NOT NULL GROUP BY ALL
),
slopes AS (
    SELECT meter_id, median((later.factor - earlier.factor) / (later.reading_day - earlier.reading_day))
           AS drift_per_day
    FROM daily earlier JOIN daily later USING (meter_id)
    WHERE later.reading_day > earlier.reading_day
    GROUP BY meter_id
)
SELECT meter_id, count(*) AS days_with_factor, min(reading_day) AS first_day, max(reading_day) AS last_day,
       drift_per_day
FROM daily JOIN slopes USING (meter_id)
GROUP BY ALL
HAVING count(*) >= 7
