WITH used AS (
    SELECT departamento, municipio, hora_int, unnest(range(24))::INT AS start_hour
    FROM cleaned_reports
    WHERE hora_int BETWEEN 0 AND 23
)
SELECT
    departamento,
    municipio,
    count(*) AS total,
    start_hour,
    count(*) FILTER ((hora_int - start_hour + 24) % 24 < 3) AS peak_total,
    (peak_total * 20000 + total) // (2 * total) / 100 AS porcentaje
FROM used
GROUP BY departamento, municipio, start_hour
QUALIFY row_number() OVER (
    PARTITION BY departamento, municipio ORDER BY peak_total DESC, start_hour
) = 1
