WITH $days,
$shifts,
first_day AS (
    SELECT meter_id, count(*) AS n, sum(usage_kwh) AS total,
           min(usage_kwh) AS min_kwh, avg(usage_kwh) AS avg_kwh, max(usage_kwh) AS peak_kwh,
           sum(co2tco2) AS co2_tonnes, avg(lagging_current_power_factor) AS factor,
           count(*) FILTER (lagging_current_power_factor < 92) / 4 AS low_hours,
           count(*) FILTER (usage_kwh > 480 AND reading_ts = reading_day) AS midnight_peaks
    FROM timed WHERE reading_day = '2018-01-01' GROUP BY meter_id
),
worst AS (
    SELECT meter_id, first(shift_name ORDER BY round(ratio, 9) DESC, shift_name) AS worst_shift
    FROM (
        SELECT meter_id, shift_name, avg(usage_kwh) / max(target_kwh) AS ratio
        FROM timed JOIN shifts USING (shift_name) WHERE reading_day = '2018-01-01' GROUP BY ALL
    )
    WHERE ratio IS NOT NULL GROUP BY meter_id
),
longer AS (
    SELECT meter_id,
           avg(total_kwh) FILTER (reading_day BETWEEN '2017-12-26' AND '2018-01-01') AS weekly_trend,
           sum(total_kwh) FILTER (reading_day BETWEEN '2018-01-01' AND '2018-02-01')
               - 980 * count(*) FILTER (reading_day BETWEEN '2018-01-01' AND '2018-02-01') AS target_deviation,
           (sum(total_kwh) FILTER (month_start = '2018-03-01') - sum(total_kwh)
               FILTER (month_start = '2018-02-01')) / 1000
               AS change_thousand_kwh
    FROM days GROUP BY meter_id
)
SELECT meter_id, n AS readings, n / 4 AS monitored_hours, total AS total_kwh, total AS avg_daily_kwh,
       min_kwh, avg_kwh, peak_kwh, co2_tonnes, factor / 100 AS avg_power_factor,
       low_hours AS hours_off_target, low_hours * 0.03 AS inefficiency_co2, (n - low_hours) / n AS performance_index,
       (total - 12500) * 0.007 AS financial_deviation, 980::DOUBLE AS dynamic_target, 980::DOUBLE AS calendar_target,
       midnight_peaks, worst_shift, weekly_trend, target_deviation, change_thousand_kwh
FROM first_day LEFT JOIN worst USING (meter_id) JOIN longer USING (meter_id)
