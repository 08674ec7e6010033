WITH numbers AS (
    SELECT plant_id,
           unnest(['usage_kwh', 'lagging_current_power_factor', 'co2tco2', 'reading_ts']) AS column_name,
           unnest([usage_kwh, lagging_current_power_factor, co2tco2,
                   (epoch_us(reading_ts) - epoch_us(TIMESTAMP '2018-01-01')) / 1e6]) AS x
    FROM energy_readings
)
SELECT plant_id, column_name, count(x) AS value_count, avg(x) AS mean_value,
       stddev_samp(x) FILTER (column_name <> 'reading_ts') AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM numbers GROUP BY plant_id, column_name
