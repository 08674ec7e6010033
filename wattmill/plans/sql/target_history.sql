WITH $usable_targets,
versions AS (
    SELECT * FROM usable_targets
    QUALIFY row_number() OVER (PARTITION BY meter_id, shift_name, valid_from ORDER BY entered_at DESC,
        revision_id DESC) = 1
)
SELECT meter_id, shift_name, valid_from,
       lead(valid_from) OVER (PARTITION BY meter_id, shift_name ORDER BY valid_from) - 1 AS valid_to,
       revision_id, target_kwh, valid_to IS NULL AS is_current
FROM versions
