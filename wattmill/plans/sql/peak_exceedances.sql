WITH $timed
SELECT meter_id, month_start, 480::DOUBLE AS peak_limit_kwh,
       count(*) FILTER (usage_kwh > 480) AS readings_above_limit,
       count(*) FILTER (usage_kwh > 480 AND reading_ts = reading_day) AS midnight_readings_above_limit,
       count(DISTINCT reading_day) FILTER (usage_kwh > 480) AS days_above_limit,
       coalesce(sum(usage_kwh - 480) FILTER (usage_kwh > 480), 0) AS excess_kwh
FROM timed GROUP BY meter_id, month_start
