WITH RECURSIVE passes(meter_id, load_type, total, size_before, usages) AS (
    SELECT meter_id, load_type, count(*), count(*) + 1, list(usage_kwh)
    FROM (SELECT DISTINCT * FROM energy_readings WHERE usage_kwh IS NOT NULL AND load_type IS NOT NULL)
    GROUP BY meter_id, load_type
    UNION ALL
    SELECT meter_id, load_type, total, len(usages), list_filter(usages, lambda x: abs(x - center) <= reach)
    FROM (
        SELECT *, list_avg(usages) AS center, 3 * list_stddev_samp(usages) + 1e-6 AS reach
        FROM passes WHERE len(usages) BETWEEN 2 AND size_before - 1
    )
)
SELECT meter_id, load_type, len(usages) AS kept, total - len(usages) AS discarded,
       list_avg(usages) AS baseline_kwh, list_min(usages) AS min_kwh, list_max(usages) AS max_kwh
FROM passes
QUALIFY row_number() OVER (PARTITION BY meter_id, load_type ORDER BY len(usages)) = 1
