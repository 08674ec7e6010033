WITH reports AS (
    SELECT * FROM shift_output
    QUALIFY row_number() OVER (PARTITION BY meter_id, shift_day, shift_name ORDER BY report_id DESC) = 1
)
SELECT meter_id, date_trunc('month', shift_day)::DATE AS month_start, shift_name, count(*) AS shifts,
       sum(run_minutes) / nullif(sum(planned_minutes), 0) AS availability,
       sum(total_tonnes) / nullif(sum(rated_tonnes_per_hour * run_minutes / 60), 0) AS performance,
       sum(good_tonnes) / nullif(sum(total_tonnes), 0) AS quality,
       availability * performance * quality AS effectiveness
FROM reports
WHERE COLUMNS(*) IS NOT NULL
GROUP BY meter_id, month_start, shift_name
