WITH counts AS (
    SELECT arma_medio, count(*) AS total, sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY arma_medio
)
SELECT arma_medio, total, (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
