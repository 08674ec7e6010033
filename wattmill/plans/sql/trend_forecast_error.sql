WITH $days,
errors AS (
    SELECT today.meter_id, today.total_kwh AS actual, avg(earlier.total_kwh) - today.total_kwh AS miss
    FROM days today
    JOIN days earlier ON earlier.meter_id = today.meter_id AND today.reading_day - earlier.reading_day BETWEEN 1 AND 7
    GROUP BY today.meter_id, today.reading_day, today.total_kwh
)
SELECT meter_id, count(*) AS scored_days, avg(miss) AS mean_error_kwh, avg(abs(miss)) AS mean_abs_error_kwh,
       CASE WHEN round(sum(abs(actual)), 6) <> 0 THEN sum(abs(miss)) / sum(abs(actual)) END AS relative_error
FROM errors WHERE miss IS NOT NULL GROUP BY meter_id
