$days,
meter_calendar AS (
    SELECT meter_id, unnest(generate_series(min(reading_day), max(reading_day), INTERVAL 1 DAY))::DATE AS reading_day
    FROM days GROUP BY meter_id
)
