WITH $timed,
usable AS (
    SELECT DISTINCT reading_id, meter_id, reading_ts, usage_kwh,
                    [meter_id, hour(reading_ts), isodow(reading_ts) // 6] AS peer_group
    FROM timed WHERE usage_kwh IS NOT NULL
),
centers AS (SELECT peer_group, median(usage_kwh) AS median_kwh FROM usable GROUP BY ALL HAVING count(*) >= 12),
spreads AS (
    SELECT peer_group, median_kwh, median(abs(usage_kwh - median_kwh)) AS spread_kwh
    FROM usable JOIN centers USING (peer_group) GROUP BY ALL
)
SELECT reading_id, meter_id, reading_ts, usage_kwh, median_kwh, spread_kwh
FROM usable JOIN spreads USING (peer_group)
WHERE spread_kwh > 1e-6 AND abs(usage_kwh - median_kwh) > 6 * spread_kwh + 1e-6
