SELECT
    'top_departamento' AS topic,
    departamento AS label,
    row_number() OVER (ORDER BY count(*) DESC, departamento)::INT AS ordinal,
    count(*) AS total
FROM cleaned_reports
GROUP BY departamento
QUALIFY ordinal <= 5
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM cleaned_reports
UNION ALL
SELECT 'capital', NULL, NULL, count(*) FROM cleaned_reports WHERE upper(municipio) LIKE '%BOGOTÁ%'
UNION ALL
SELECT DISTINCT 'genero', genero, NULL::INT, NULL::BIGINT FROM cleaned_reports
