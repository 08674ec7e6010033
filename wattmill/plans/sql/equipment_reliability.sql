WITH $timed,
running AS (
    SELECT DISTINCT meter_id, interval_start FROM timed WHERE usage_kwh > 0
),
faults AS (
    SELECT *, lag(failed_at) OVER (PARTITION BY meter_id ORDER BY failed_at) AS previous
    FROM (SELECT DISTINCT meter_id, failed_at FROM fault_log WHERE failed_at IS NOT NULL)
),
events AS (
    SELECT meter_id, interval_start FROM running
    UNION ALL BY NAME
    SELECT meter_id, failed_at, CASE WHEN previous IS NOT NULL THEN (
               SELECT count(*) / 4 FROM running
               WHERE running.meter_id = faults.meter_id AND interval_start >= previous AND interval_start < failed_at
           ) END AS spell_hours
    FROM faults
)
SELECT plant_id, process_area,
       count(DISTINCT meter_id) AS listed_meters,
       count(interval_start) / 4 AS running_hours,
       count(failed_at) AS faults,
       count(interval_start) / 4 / nullif(count(failed_at), 0) AS mean_hours_between_faults,
       count(spell_hours) AS spells,
       median(spell_hours) AS median_spell_hours
FROM meters LEFT JOIN events USING (meter_id)
GROUP BY plant_id, process_area
