WITH $meter_calendar
SELECT meter_id, reading_day, count(reading_id) AS readings, count(reading_id) / 4 AS monitored_hours,
       count(DISTINCT interval_start) AS covered_intervals, count(DISTINCT interval_start) / 96 AS coverage,
       count(*) FILTER (received_at > reading_ts + INTERVAL 24 HOUR) AS late_readings
FROM meter_calendar LEFT JOIN timed USING (meter_id, reading_day)
GROUP BY ALL
