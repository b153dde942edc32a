WITH genders AS (
    SELECT genero, count(*) AS of_gender FROM cleaned_reports GROUP BY ALL
), weapons AS (
    SELECT arma_medio, count(*) AS of_weapon FROM cleaned_reports GROUP BY ALL
), cells AS (
    SELECT *, unnest((SELECT list(genders) FROM genders), recursive := true) FROM weapons
), counts AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM cleaned_reports AS report
            WHERE report.genero = cells.genero
                AND report.arma_medio IS NOT DISTINCT FROM cells.arma_medio
        ) AS total
    FROM cells
)
SELECT
    genero,
    arma_medio,
    total,
    (total * 20000 + of_gender) // (2 * of_gender) / 100 AS pct_of_genero,
    (total * 20000 + of_weapon) // (2 * of_weapon) / 100 AS pct_of_arma,
    of_gender * of_weapon / (SELECT count(*) FROM cleaned_reports) AS expected
FROM counts
