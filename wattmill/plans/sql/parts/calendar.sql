-- The days of 2018 with their Portuguese names.
calendar AS (
    SELECT range::DATE AS calendar_date,
           year(range)::INTEGER AS year,
           month(range)::INTEGER AS month,
           ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho',
            'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'][month(range)] AS month_name,
           day(range)::INTEGER AS day,
           ['segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sábado',
               'domingo'][isodow(range)]
               AS day_name,
           week(range)::INTEGER AS week_number,
           (isodow(range) > 5)::INTEGER AS is_weekend
    FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY)
)
