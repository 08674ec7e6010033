SELECT reading_id,
       if(week_status IS NULL, -1, dense_rank() OVER (ORDER BY week_status NULLS LAST) - 1)::INTEGER
           AS week_status_code,
       if(day_of_week IS NULL, -1, dense_rank() OVER (ORDER BY day_of_week NULLS LAST) - 1)::INTEGER
           AS day_of_week_code,
       if(load_type IS NULL, -1, dense_rank() OVER (ORDER BY load_type NULLS LAST) - 1)::INTEGER AS load_type_code
FROM energy_readings
