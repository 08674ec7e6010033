WITH $timed
SELECT meter_id, date_trunc('week', reading_ts)::DATE AS week_start, count(*) AS readings,
       count(*) FILTER (lagging_current_power_factor < 92) / 4 AS hours_off_target,
       1 - hours_off_target / readings AS performance_index, 1 - 4 * hours_off_target / readings AS time_in_target_share
FROM timed GROUP BY meter_id, week_start
