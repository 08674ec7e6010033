WITH $clean_records,
versions AS (
    SELECT *, record_id AS source_id, true AS from_feed FROM clean_records
    UNION ALL BY NAME
    SELECT *, reading_id AS source_id, false AS from_feed, received_at AS arrived_at FROM energy_readings
),
winners AS (
    FROM versions WHERE reading_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_ts ORDER BY from_feed DESC, arrived_at DESC,
        source_id DESC) = 1
)
SELECT plant_id,
       reading_ts::DATE AS reading_day,
       CASE WHEN reading_ts <> date_trunc('minute', reading_ts) THEN NULL
            WHEN hour(reading_ts) BETWEEN 6 AND 13 THEN 'Turno A'
            WHEN hour(reading_ts) BETWEEN 14 AND 21 THEN 'Turno B'
            ELSE 'Turno C' END AS shift_name,
       count(*) AS readings,
       sum(usage_kwh) AS total_kwh,
       max(usage_kwh) AS peak_kwh,
       sum(co2tco2) AS co2_tonnes,
       avg(lagging_current_power_factor) / 100 AS avg_power_factor,
       count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target
FROM winners
GROUP BY ALL
