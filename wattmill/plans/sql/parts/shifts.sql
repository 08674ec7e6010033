shifts(shift_name, shift_period, target_kwh) AS (
    VALUES ('Turno A', 'Manhã', 350::DOUBLE), ('Turno B', 'Tarde', 380), ('Turno C', 'Noite/Madrugada', 250)
)
