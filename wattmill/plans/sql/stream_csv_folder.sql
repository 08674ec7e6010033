WITH $exported
SELECT meter_id, load_type, count(DISTINCT file_id) AS files, count(*) AS readings, sum(usage_kwh) AS total_kwh,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM exported GROUP BY ALL
