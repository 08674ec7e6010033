WITH $fact,
$calendar
SELECT month_name, shift_period,
       coalesce(MAP {'Light_Load': 'Carga Leve', 'Medium_Load': 'Carga Média',
           'Maximum_Load': 'Carga Máxima'}[load_type],
                load_type) AS regime_carga,
       coalesce(MAP {'Weekday': 'Dia Útil', 'Weekend': 'Fim de Semana'}[week_status], week_status) AS status_da_semana,
       count(*) AS readings, sum(usage_kwh) AS total_kwh, avg(usage_kwh) AS avg_kwh, sum(co2tco2) AS co2_tonnes
FROM fact LEFT JOIN calendar ON calendar_date = reading_day
GROUP BY ALL
