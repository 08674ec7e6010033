$timed,
shift_points AS (
    SELECT meter_id, shift_day, shift_name, shift_kwh, total_tonnes
    FROM (
        SELECT meter_id, (reading_ts - INTERVAL 6 HOUR)::DATE AS shift_day, worked_shift AS shift_name,
               32 * avg(usage_kwh) AS shift_kwh
        FROM timed WHERE usage_kwh IS NOT NULL GROUP BY 1, 2, 3
    )
    JOIN (
        SELECT * FROM shift_output
        QUALIFY row_number() OVER (PARTITION BY meter_id, shift_day, shift_name ORDER BY report_id DESC) = 1
    ) USING (meter_id, shift_day, shift_name)
    WHERE total_tonnes IS NOT NULL
)
