$shifts,
usable_targets AS (
    SELECT sheet.* REPLACE (shifts.shift_name AS shift_name)
    FROM shift_targets sheet
    JOIN shifts
      ON lower(shifts.shift_name) = lower(regexp_replace(sheet.shift_name, '\A[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '',
          'g'))
    WHERE sheet.valid_from IS NOT NULL AND sheet.target_kwh IS NOT NULL
)
