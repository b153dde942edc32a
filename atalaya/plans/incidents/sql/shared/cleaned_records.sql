-- The complete records of the delivered files, with their calendar and time-of-day columns.
SELECT
    *,
    CASE WHEN regexp_full_match(fecha_hecho, '\d{4}-\d\d-\d\d') AND fecha_hecho >= '0001'
        THEN TRY_CAST(fecha_hecho AS DATE) END AS fecha,
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    (dayofweek(fecha) + 1)::INT AS dia_semana,
    CASE WHEN regexp_full_match(hora_hecho[:2], ' ?[+-]?\d+ ?')
        THEN TRY_CAST(hora_hecho[:2] AS INT) END AS hora_int,
    CASE
        WHEN hora_int BETWEEN 6 AND 11 THEN 'MAÑANA'
        WHEN hora_int BETWEEN 12 AND 17 THEN 'TARDE'
        WHEN hora_int BETWEEN 18 AND 21 THEN 'NOCHE'
        ELSE 'MADRUGADA'
    END AS franja_horaria
FROM csv_records
WHERE departamento IS NOT NULL AND municipio IS NOT NULL AND genero IS NOT NULL
