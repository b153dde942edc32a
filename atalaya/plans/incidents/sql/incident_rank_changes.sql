WITH ranked AS (
    SELECT
        anio,
        departamento,
        municipio,
        count(*) AS total,
        rank() OVER (PARTITION BY anio ORDER BY count(*) DESC)::INT AS year_rank
    FROM cleaned_reports
    WHERE fecha IS NOT NULL
    GROUP BY anio, departamento, municipio
), year_before AS (
    SELECT anio + 1 AS anio, departamento, municipio, year_rank AS prev_rank FROM ranked
)
SELECT *, prev_rank - year_rank AS climb
FROM ranked
LEFT JOIN year_before USING (anio, departamento, municipio)
