WITH counts AS (
    SELECT franja_horaria, count(*) AS total, sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY franja_horaria
)
SELECT franja_horaria, total, (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
