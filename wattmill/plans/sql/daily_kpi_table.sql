WITH $timed
SELECT meter_id, reading_day,
       $daily_measures
FROM timed GROUP BY meter_id, reading_day
