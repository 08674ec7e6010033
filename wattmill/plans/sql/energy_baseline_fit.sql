WITH $shift_points
SELECT meter_id, count(*) AS shifts, regr_intercept(shift_kwh, total_tonnes) AS fixed_kwh,
       regr_slope(shift_kwh, total_tonnes) AS kwh_per_tonne,
       CASE WHEN count(DISTINCT round(shift_kwh, 6)) > 1 THEN corr(shift_kwh, total_tonnes) ** 2 END AS r_squared
FROM shift_points
GROUP BY meter_id
HAVING count(*) >= 5 AND count(DISTINCT total_tonnes) >= 2
