SELECT reading_ts::DATE AS reading_day, count(*) AS readings, count(DISTINCT meter_id) AS meters,
       sum(usage_kwh) AS total_kwh, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
FROM energy_readings GROUP BY ALL
