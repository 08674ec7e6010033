WITH $timed
SELECT plant_id, reading_day, count(*) AS readings, count(DISTINCT meter_id) AS meters, sum(usage_kwh) AS total_kwh,
       min(usage_kwh) AS min_kwh, avg(usage_kwh) AS avg_kwh, max(usage_kwh) AS peak_kwh,
       first(reading_ts ORDER BY usage_kwh DESC, reading_ts) FILTER (usage_kwh IS NOT NULL) AS peak_ts
FROM timed GROUP BY ALL
