WITH counts (report, value_1, value_2, total) AS (
    SELECT 'overview', NULL, NULL, count(*) FROM cleaned_records
    UNION ALL SELECT 'departamento', departamento, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL SELECT 'genero', genero, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL SELECT 'grupo_etario', grupo_etario, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL SELECT 'arma_medio', arma_medio, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL SELECT 'zona', zona, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL
    SELECT 'franja_horaria', franja_horaria, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL
    SELECT 'dia_semana', dia_semana::VARCHAR, NULL, count(*) FROM cleaned_records GROUP BY 2
    UNION ALL
    SELECT 'municipio+departamento', municipio, departamento, count(*)
    FROM cleaned_records GROUP BY 2, 3
    UNION ALL
    SELECT 'genero+arma_medio', genero, arma_medio, count(*) FROM cleaned_records GROUP BY 2, 3
)
SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY
            CASE WHEN report = 'dia_semana' THEN value_1 END NULLS FIRST,
            total DESC, value_1 NULLS LAST, value_2 NULLS LAST
    )::INT AS ordinal,
    value_1,
    value_2,
    total,
    CASE WHEN report IN ('genero', 'grupo_etario', 'arma_medio', 'zona', 'franja_horaria')
        THEN (total * 20000 + kept) // (2 * kept) / 100 END AS porcentaje
FROM (SELECT *, sum(total) OVER (PARTITION BY report) AS kept FROM counts)
QUALIFY ordinal <= 10
    OR report NOT IN ('departamento', 'municipio+departamento', 'genero+arma_medio')
