SELECT period_name, reading_id, meter_id, reading_ts, usage_kwh
FROM energy_readings
JOIN (VALUES ('day', DATE '2018-01-01', DATE '2018-01-01'),
             ('range', DATE '2018-01-01', DATE '2018-02-01'),
             ('trailing', DATE '2017-12-26', DATE '2018-01-01')) periods(period_name, first_day, last_day)
  ON reading_ts::DATE BETWEEN first_day AND last_day
