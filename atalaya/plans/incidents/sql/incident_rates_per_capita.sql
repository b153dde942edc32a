SELECT
    municipio_id,
    anio,
    count(*) AS total,
    poblacion,
    CASE WHEN poblacion > 0 THEN total * 100000 / poblacion END AS rate_per_100k
FROM cleaned_reports
LEFT JOIN municipalities USING (departamento, municipio)
WHERE fecha IS NOT NULL
GROUP BY municipio_id, anio, poblacion
