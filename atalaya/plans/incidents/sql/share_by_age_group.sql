WITH counts AS (
    SELECT grupo_etario, count(*) AS total, sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY grupo_etario
)
SELECT grupo_etario, total, (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
