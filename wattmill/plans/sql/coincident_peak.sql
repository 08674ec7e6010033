WITH $current_readings,
draws AS (
    SELECT plant_id, month_start, interval_start, meter_id, sum(usage_kwh) AS kwh
    FROM current_readings WHERE usage_kwh IS NOT NULL GROUP BY ALL
),
loads AS (
    SELECT plant_id, month_start, interval_start, sum(kwh) AS load_kwh,
           first(meter_id ORDER BY round(kwh, 6) DESC, meter_id) AS top_meter_id
    FROM draws GROUP BY ALL
)
SELECT plant_id, month_start, interval_start AS peak_start, load_kwh AS peak_kwh, top_meter_id,
       CASE WHEN round(load_kwh, 6) > 0 THEN avg(load_kwh) OVER (PARTITION BY plant_id, month_start) / load_kwh END
           AS load_factor
FROM loads
QUALIFY row_number() OVER (PARTITION BY plant_id, month_start ORDER BY round(load_kwh, 6) DESC, interval_start) = 1
