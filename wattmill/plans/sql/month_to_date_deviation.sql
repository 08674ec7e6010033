WITH $timed
SELECT plant_id, reading_day,
       sum(sum(usage_kwh)) OVER so_far AS running_kwh,
       sum(count(DISTINCT meter_id)) OVER so_far * 980::DOUBLE AS running_target_kwh,
       running_kwh - running_target_kwh AS running_deviation_kwh,
       running_kwh / day(reading_day) * day(last_day(reading_day)) AS projected_kwh
FROM timed
GROUP BY plant_id, month_start, reading_day
WINDOW so_far AS (PARTITION BY plant_id, month_start ORDER BY reading_day)
