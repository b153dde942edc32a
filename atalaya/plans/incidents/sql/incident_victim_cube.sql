WITH counts AS (
    SELECT
        concat_ws(
            ',',
            CASE grouping(genero) WHEN 0 THEN 'genero' END,
            CASE grouping(grupo_etario) WHEN 0 THEN 'grupo_etario' END,
            CASE grouping(arma_medio) WHEN 0 THEN 'arma_medio' END,
            CASE grouping(zona) WHEN 0 THEN 'zona' END,
            CASE grouping(franja_horaria) WHEN 0 THEN 'franja_horaria' END
        ) AS grouped_by,
        genero, grupo_etario, arma_medio, zona, franja_horaria,
        count(*) AS total,
        max(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY CUBE (genero, grupo_etario, arma_medio, zona, franja_horaria)
)
SELECT * EXCLUDE (kept), (total * 20000 + kept) // (2 * kept) / 100 AS porcentaje
FROM counts
WHERE total > 0
