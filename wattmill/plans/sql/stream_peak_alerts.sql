SELECT DISTINCT reading_id, meter_id, plant_id, reading_ts, usage_kwh, coalesce(peak_limit_kwh, 480) AS limit_kwh
FROM energy_readings LEFT JOIN plants USING (plant_id)
WHERE usage_kwh > limit_kwh
