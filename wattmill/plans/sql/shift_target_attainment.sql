WITH $timed,
$usable_targets,
worked AS (
    SELECT meter_id, (reading_ts - INTERVAL 6 HOUR)::DATE AS shift_day, worked_shift AS shift_name,
           sum(usage_kwh) AS total_kwh
    FROM timed GROUP BY 1, 2, 3
)
SELECT worked.*, planned.revision_id, coalesce(planned.target_kwh, shifts.target_kwh) AS target_kwh,
       total_kwh / nullif(coalesce(planned.target_kwh, shifts.target_kwh), 0) AS attainment
FROM worked
JOIN shifts ON shifts.shift_name = worked.shift_name
LEFT JOIN usable_targets planned
       ON planned.meter_id = worked.meter_id AND planned.shift_name = worked.shift_name AND valid_from <= shift_day
QUALIFY row_number() OVER (PARTITION BY worked.meter_id, shift_day, worked.shift_name
                           ORDER BY valid_from DESC, entered_at DESC, revision_id DESC) = 1
