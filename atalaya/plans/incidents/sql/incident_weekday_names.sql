SELECT
    dia_semana,
    ['DOMINGO', 'LUNES', 'MARTES', 'MIÉRCOLES', 'JUEVES', 'VIERNES', 'SÁBADO'][dia_semana]
        AS nombre_dia,
    count(*) AS total
FROM cleaned_reports
GROUP BY dia_semana
