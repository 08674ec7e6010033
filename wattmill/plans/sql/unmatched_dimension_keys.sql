WITH checked AS (
    SELECT plant_id, meter_id, usage_kwh,
           unnest(['meter', 'plant', 'date', 'shift']) AS dimension_name,
           unnest([meter_id NOT IN (SELECT meter_id FROM meters),
                   plant_id NOT IN (SELECT plant_id FROM plants),
                   year(reading_ts) IS DISTINCT FROM 2018,
                   microsecond(reading_ts) IS DISTINCT FROM 0]) AS unmatched
    FROM energy_readings
)
SELECT plant_id, dimension_name, count(*) AS readings, count(*) FILTER (unmatched) AS unmatched_readings,
       count(DISTINCT meter_id) FILTER (unmatched) AS unmatched_meters,
       coalesce(sum(usage_kwh) FILTER (unmatched), 0) AS unmatched_kwh
FROM checked GROUP BY ALL
