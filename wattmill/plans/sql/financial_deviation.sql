WITH $timed,
months AS (
    SELECT plant_id, meter_id, month_start, sum(usage_kwh) AS total_kwh,
           count(DISTINCT reading_day) AS days_with_readings
    FROM timed GROUP BY ALL
)
SELECT months.*,
       (total_kwh - 12500 * days_with_readings) * 0.007 AS financial_deviation,
       (total_kwh - 12500 * days_with_readings) * coalesce(tariff_per_kwh / 100, 0.007) AS plant_tariff_deviation
FROM months LEFT JOIN plants USING (plant_id)
