WITH $shift_points,
baselines AS (
    SELECT meter_id, regr_intercept(shift_kwh, total_tonnes) AS fixed_kwh,
           regr_slope(shift_kwh, total_tonnes) AS kwh_per_tonne
    FROM shift_points WHERE shift_day <= '2018-01-31'
    GROUP BY meter_id HAVING count(*) >= 5 AND count(DISTINCT total_tonnes) >= 2
),
later AS (
    SELECT meter_id, shift_day, sum(shift_kwh) AS actual_kwh,
           sum(fixed_kwh + kwh_per_tonne * total_tonnes) AS expected_kwh
    FROM shift_points JOIN baselines USING (meter_id) WHERE shift_day > '2018-01-31' GROUP BY ALL
)
SELECT *, expected_kwh - actual_kwh AS saved_kwh,
       sum(expected_kwh - actual_kwh) OVER (PARTITION BY meter_id ORDER BY shift_day) AS cumulative_saved_kwh
FROM later
