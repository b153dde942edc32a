SELECT
    franja_horaria,
    count(*) AS total,
    list_position(['MADRUGADA', 'MAÑANA', 'TARDE', 'NOCHE'], franja_horaria) AS ordinal
FROM cleaned_reports
GROUP BY franja_horaria
