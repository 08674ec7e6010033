WITH totals AS (
    SELECT plant_id, meter_id, sum(usage_kwh) AS total_kwh FROM energy_readings GROUP BY ALL
    HAVING round(total_kwh, 6) > 0
)
SELECT *, (row_number() OVER ranking)::INTEGER AS consumer_rank,
       total_kwh / sum(total_kwh) OVER plant AS usage_share,
       sum(total_kwh) OVER ranking / sum(total_kwh) OVER plant AS cumulative_share
FROM totals
WINDOW plant AS (PARTITION BY plant_id), ranking AS (PARTITION BY plant_id ORDER BY round(total_kwh, 6) DESC, meter_id)
