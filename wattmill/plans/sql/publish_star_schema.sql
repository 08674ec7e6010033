SELECT unnest(['fact_energy_raw', 'vw_fact_consumo', 'dim_load_type', 'dim_week_status', 'dim_time', 'dim_shift',
       'dim_date'])
           AS relation_name,
       unnest([count(*), count(*), count(DISTINCT [load_type]), count(DISTINCT [week_status]), 1440, 1440, 365])
           AS row_count
FROM energy_readings
