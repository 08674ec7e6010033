WITH $timed,
months AS (
    SELECT plant_id, month_start, grid_region, sum(co2tco2) AS co2_tonnes,
           sum(co2tco2) FILTER (usage_kwh IS NOT NULL) AS paired_tonnes,
           sum(usage_kwh) FILTER (co2tco2 IS NOT NULL) AS paired_kwh,
           sum(sum(co2tco2)) OVER (PARTITION BY grid_region, month_start) AS region_tonnes
    FROM timed LEFT JOIN plants USING (plant_id)
    GROUP BY plant_id, month_start, grid_region
)
SELECT plant_id, month_start, grid_region, co2_tonnes,
       sum(co2_tonnes) OVER (PARTITION BY plant_id, year(month_start) ORDER BY month_start) AS year_to_date_tonnes,
       CASE WHEN round(paired_kwh, 6) <> 0 THEN 1000 * paired_tonnes / paired_kwh END AS kg_per_kwh,
       CASE WHEN round(region_tonnes, 6) <> 0 THEN co2_tonnes / region_tonnes END AS region_share
FROM months
