WITH $calendar
SELECT calendar.*, count(reading_id) AS readings
FROM calendar LEFT JOIN energy_readings ON reading_ts::DATE = calendar_date
GROUP BY ALL
