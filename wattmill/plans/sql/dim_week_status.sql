SELECT week_status, coalesce(caption, week_status) AS status_da_semana
FROM (SELECT week_status FROM energy_readings GROUP BY ALL)
LEFT JOIN (VALUES ('Weekday', 'Dia Útil'), ('Weekend', 'Fim de Semana')) captions(week_status, caption)
    USING (week_status)
