WITH RECURSIVE covers(center_id, covered_id) AS (
    SELECT center_id, center_id FROM cost_centers
    UNION
    SELECT parent.center_id, covered_id
    FROM covers
    JOIN cost_centers child ON child.center_id = covers.center_id
    JOIN cost_centers parent ON parent.center_id = child.parent_center_id
),
roots AS (
    SELECT covered_id AS center_id, covers.center_id AS root_center_id
    FROM covers JOIN cost_centers top USING (center_id)
    WHERE NOT EXISTS (SELECT 1 FROM cost_centers above WHERE above.center_id = top.parent_center_id)
),
used AS (SELECT meter_id, sum(usage_kwh) AS kwh, sum(co2tco2) AS tonnes FROM energy_readings GROUP BY meter_id)
SELECT covers.center_id, root_center_id, count(DISTINCT covered_id) AS covered_centers,
       count(meter_id) AS covered_meters,
       coalesce(sum(kwh), 0) AS total_kwh, coalesce(sum(tonnes), 0) AS co2_tonnes
FROM covers
LEFT JOIN roots ON roots.center_id = covers.center_id
LEFT JOIN meters ON meters.center_id = covered_id
LEFT JOIN used USING (meter_id)
GROUP BY ALL
