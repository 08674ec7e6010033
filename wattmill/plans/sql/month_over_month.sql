WITH $timed,
months AS (SELECT meter_id, month_start, sum(usage_kwh) AS total_kwh FROM timed GROUP BY ALL)
SELECT months.*, earlier.total_kwh AS previous_kwh,
       (months.total_kwh - previous_kwh) / 1000 AS change_thousand_kwh,
       CASE WHEN round(previous_kwh, 6) <> 0 THEN months.total_kwh / previous_kwh - 1 END AS change_ratio
FROM months
LEFT JOIN months earlier ON earlier.meter_id = months.meter_id
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
