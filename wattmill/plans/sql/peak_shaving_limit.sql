-- The limit lies just below the lowest reading that still has less than 1 % of the energy above it.
WITH $timed,
levels AS (
    SELECT plant_id, month_start, usage_kwh,
           count(*) OVER from_top AS at_or_above,
           sum(usage_kwh) OVER from_top - usage_kwh * count(*) OVER from_top AS energy_above,
           sum(usage_kwh) OVER whole AS total_kwh, max(usage_kwh) OVER whole AS peak_kwh
    FROM (SELECT DISTINCT * FROM timed WHERE usage_kwh > 0)
    WINDOW whole AS (PARTITION BY plant_id, month_start),
           from_top AS (PARTITION BY plant_id, month_start ORDER BY usage_kwh DESC)
)
SELECT plant_id, month_start, total_kwh, peak_kwh,
       usage_kwh - (0.01 * total_kwh - energy_above) / at_or_above AS limit_kwh
FROM levels
WHERE energy_above < 0.01 * total_kwh
QUALIFY row_number() OVER (PARTITION BY plant_id, month_start ORDER BY usage_kwh) = 1
