WITH $current_readings,
low AS (
    SELECT *, usage_kwh * (sqrt((100 / lagging_current_power_factor) ** 2 - 1) - sqrt((100 / 92) ** 2 - 1)) AS kvarh
    FROM current_readings
    WHERE usage_kwh > 0 AND lagging_current_power_factor > 0 AND lagging_current_power_factor < 92
)
SELECT meter_id, month_start, count(*) AS low_readings, sum(kvarh) AS excess_kvarh, 4 * max(kvarh) AS capacitor_kvar
FROM low GROUP BY ALL
