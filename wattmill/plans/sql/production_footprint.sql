WITH $timed,
worked AS (
    SELECT *,
           coalesce(good_tonnes BETWEEN 0 AND total_tonnes, false) AS traced,
           if(traced AND total_tonnes > 0, good_tonnes / total_tonnes, 0) AS product,
           if(traced AND total_tonnes > 0, 1 - product, 0) AS scrap,
           if(traced AND total_tonnes = 0, 1, 0) AS idle
    FROM (
        SELECT meter_id, (reading_ts - INTERVAL 6 HOUR)::DATE AS shift_day, worked_shift AS shift_name,
               coalesce(sum(usage_kwh), 0) AS kwh, coalesce(sum(co2tco2), 0) AS co2
        FROM timed GROUP BY 1, 2, 3
    )
    LEFT JOIN (
        SELECT * FROM shift_output
        QUALIFY row_number() OVER (PARTITION BY meter_id, shift_day, shift_name ORDER BY report_id DESC) = 1
    ) USING (meter_id, shift_day, shift_name)
)
SELECT meter_id, date_trunc('month', shift_day)::DATE AS month_start,
       sum(kwh * product) AS product_kwh, sum(kwh * scrap) AS scrap_kwh, sum(kwh * idle) AS idle_kwh,
       sum(if(traced, 0, kwh)) AS untraced_kwh,
       sum(co2 * product) AS product_co2, sum(co2 * scrap) AS scrap_co2, sum(co2 * idle) AS idle_co2,
       sum(if(traced, 0, co2)) AS untraced_co2,
       sum(if(traced, worked.good_tonnes, 0)) AS good_tonnes,
       sum(kwh) FILTER (traced) / nullif(sum(worked.good_tonnes) FILTER (traced), 0) AS kwh_per_good_tonne,
       sum(co2) FILTER (traced) / nullif(sum(worked.good_tonnes) FILTER (traced), 0) AS co2_per_good_tonne
FROM worked
GROUP BY 1, 2
