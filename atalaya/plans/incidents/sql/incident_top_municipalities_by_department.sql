WITH counts AS (
    SELECT
        departamento,
        municipio,
        row_number() OVER (PARTITION BY departamento ORDER BY count(*) DESC, municipio)::INT
            AS ordinal,
        count(*) AS total_hurtos,
        sum(count(*)) OVER (PARTITION BY departamento) AS in_department
    FROM cleaned_reports
    GROUP BY departamento, municipio
)
SELECT
    * EXCLUDE (in_department),
    (total_hurtos * 20000 + in_department) // (2 * in_department) / 100 AS porcentaje
FROM counts
WHERE ordinal <= 10
