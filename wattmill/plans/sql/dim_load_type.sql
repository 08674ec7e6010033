SELECT load_type, coalesce(caption, load_type) AS regime_carga
FROM (SELECT load_type FROM energy_readings GROUP BY ALL)
LEFT JOIN (VALUES ('Light_Load', 'Carga Leve'), ('Medium_Load', 'Carga Média'), ('Maximum_Load', 'Carga Máxima'))
    captions(load_type, caption) USING (load_type)
