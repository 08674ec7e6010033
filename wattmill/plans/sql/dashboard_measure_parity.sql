WITH $timed,
selectable AS (
    SELECT * FROM timed WHERE shift_name IS NOT NULL
    UNION ALL
    SELECT * REPLACE (NULL AS shift_name) FROM timed
),
measured AS (
    SELECT meter_id, reading_day, shift_name,
       $daily_measures
    FROM selectable GROUP BY meter_id, reading_day, shift_name
),
amounts AS (
    FROM measured UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (meter_id, reading_day, shift_name))))
),
checked AS (
    SELECT shown.*,
           CASE WHEN shown.measure IS NULL OR shown.measure NOT IN (
                    'monitored_hours', 'total_kwh', 'min_kwh', 'avg_kwh', 'peak_kwh', 'co2_tonnes', 'avg_power_factor',
                    'hours_off_target', 'inefficiency_co2', 'performance_index', 'readings_above_limit', 'weekly_trend',
                    'target_deviation', 'financial_deviation') THEN 'unknown_measure'
                WHEN shown.shift_name NOT IN ('Turno A', 'Turno B', 'Turno C') THEN 'unknown_shift'
                WHEN shown_day IS NULL THEN 'no_day' END AS obstacle,
           CASE WHEN obstacle IS NOT NULL THEN NULL
                WHEN shown.measure = 'weekly_trend' THEN (
                    SELECT avg(total_kwh) FROM measured
                    WHERE measured.meter_id = shown.meter_id
                      AND measured.shift_name IS NOT DISTINCT FROM shown.shift_name
                      AND shown_day - measured.reading_day BETWEEN 0 AND 6)
                WHEN shown.measure IN ('monitored_hours', 'hours_off_target', 'inefficiency_co2',
                    'readings_above_limit') THEN coalesce(amount, 0)
                ELSE amount END AS fact_value
    FROM dashboard_values shown
    LEFT JOIN amounts ON amounts.meter_id = shown.meter_id AND amounts.reading_day = shown_day
         AND amounts.shift_name IS NOT DISTINCT FROM shown.shift_name AND amounts.measure = shown.measure
)
SELECT value_id, meter_id, shown_day, shift_name, measure,
       CASE WHEN obstacle IS NOT NULL THEN obstacle
            WHEN shown_value IS NULL AND fact_value IS NOT NULL THEN 'blank'
            WHEN shown_value IS NOT NULL AND fact_value IS NULL THEN 'no_readings'
            WHEN abs(shown_value - fact_value) > 0.5 / pow(10, coalesce(decimals, 0)) + 1e-6 THEN 'differs'
       END AS finding,
       shown_value, fact_value, shown_value - fact_value AS difference
FROM checked
WHERE finding IS NOT NULL
