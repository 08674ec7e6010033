WITH $timed
SELECT plant_id, (isodow(reading_ts) > 5)::INTEGER AS is_weekend,
       date_diff('minute', reading_day::TIMESTAMP, interval_start)::INTEGER AS time_key,
       count(*) AS readings, avg(usage_kwh) AS avg_kwh, max(usage_kwh) AS peak_kwh,
       avg((lagging_current_power_factor < 92)::INTEGER) AS low_factor_share
FROM timed GROUP BY ALL
