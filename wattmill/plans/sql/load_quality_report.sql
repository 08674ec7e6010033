WITH $exported,
lines AS (
    SELECT *,
           [reading_ts::VARCHAR, (usage_kwh + 0)::VARCHAR, (lagging_current_power_factor + 0)::VARCHAR,
            (co2tco2 + 0)::VARCHAR, week_status, day_of_week, load_type] AS content,
           epoch(reading_ts) - epoch(lag(reading_ts) OVER (PARTITION BY file_id ORDER BY reading_ts)) AS gap
    FROM exported
)
SELECT file_id,
       count(line_number) AS row_count,
       coalesce(sum(7 - list_count(content)), 0)::BIGINT AS null_fields,
       count(line_number) - count(DISTINCT content) AS duplicate_rows,
       count(line_number) - count(*) FILTER (dayname(reading_ts) = day_of_week) AS weekday_mismatches,
       count(*) FILTER (gap <> 900) AS irregular_gaps,
       min(reading_ts) AS first_ts,
       max(reading_ts) AS last_ts
FROM sound_files LEFT JOIN lines USING (file_id)
GROUP BY file_id
