WITH counts AS (
    SELECT genero, count(*) AS total, sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY genero
)
SELECT genero, total, (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
