SELECT
    'top_departamentos' AS chart,
    departamento AS label,
    row_number() OVER (ORDER BY count(*) DESC, departamento)::INT AS ordinal,
    count(*) AS total,
    NULL::DOUBLE AS porcentaje
FROM cleaned_reports
GROUP BY departamento
QUALIFY ordinal <= 10
UNION ALL
SELECT
    'tipo_arma', arma_medio,
    row_number() OVER (ORDER BY count(*) DESC, arma_medio NULLS LAST)::INT, count(*), NULL
FROM cleaned_reports
GROUP BY arma_medio
UNION ALL
SELECT
    'franja_horaria', franja_horaria,
    list_position(['MADRUGADA', 'MAÑANA', 'TARDE', 'NOCHE'], franja_horaria), count(*), NULL
FROM cleaned_reports
GROUP BY franja_horaria
UNION ALL
SELECT
    'distribucion_genero', genero, NULL, count(*),
    (count(*) * 2000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10
FROM cleaned_reports
GROUP BY genero
