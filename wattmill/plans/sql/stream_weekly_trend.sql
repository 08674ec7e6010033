WITH $timed
SELECT plant_id, anchor_day, sum(usage_kwh) AS window_kwh, count(DISTINCT reading_day) AS days_in_window,
       window_kwh / days_in_window AS weekly_trend_kwh
FROM (SELECT *, reading_day + unnest(range(7))::INTEGER AS anchor_day FROM timed WHERE usage_kwh IS NOT NULL)
GROUP BY plant_id, anchor_day
