WITH counts AS (
    SELECT zona, count(*) AS total, sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY zona
)
SELECT zona, total, (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
