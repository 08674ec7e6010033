WITH $current_readings,
used AS (
    SELECT *, hour(reading_ts) AS hour FROM current_readings WHERE usage_kwh IS NOT NULL
),
prices AS (
    SELECT hours.*, coalesce(is_peak, false) AS on_peak, coalesce(price_per_kwh, tariff_per_kwh, 0.70) AS price
    FROM (SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT plant_id, reading_day FROM used)) hours
    LEFT JOIN plants ON plants.plant_id = hours.plant_id
    LEFT JOIN (FROM tariff_periods WHERE COLUMNS(*) IS NOT NULL) periods
        ON periods.plant_id = hours.plant_id AND valid_from <= reading_day
       AND day_kind = if(isodow(reading_day) > 5, 'Weekend', 'Weekday')
       AND if(end_hour > start_hour, hour >= start_hour AND hour < end_hour, hour >= start_hour OR hour < end_hour)
    QUALIFY row_number() OVER (PARTITION BY hours.plant_id, reading_day, hour
        ORDER BY valid_from DESC, period_id DESC) = 1
)
SELECT plant_id, month_start,
       sum(if(on_peak, usage_kwh, 0)) AS on_peak_kwh,
       sum(if(on_peak, 0, usage_kwh)) AS off_peak_kwh,
       sum(if(on_peak, usage_kwh * price, 0)) AS on_peak_cost,
       sum(if(on_peak, 0, usage_kwh * price)) AS off_peak_cost,
       sum(if(on_peak AND usage_kwh > 0 AND price > cheapest, usage_kwh * (price - cheapest), 0)) AS load_move_saving
FROM used
JOIN (SELECT *, min(price) FILTER (NOT on_peak) OVER (PARTITION BY plant_id, reading_day) AS cheapest FROM prices)
    USING (plant_id, reading_day, hour)
GROUP BY ALL
