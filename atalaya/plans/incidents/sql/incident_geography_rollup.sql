WITH groups AS (
    SELECT
        (3 - grouping(departamento) - grouping(municipio) - grouping(zona))::INT AS depth,
        departamento,
        municipio,
        zona,
        count(*) AS total,
        sum(cantidad)::BIGINT AS cantidad_total
    FROM cleaned_reports
    GROUP BY ROLLUP (departamento, municipio, zona)
), enclosed AS (
    SELECT
        *,
        sum(total) OVER (
            PARTITION BY depth, if(depth > 1, departamento, NULL), if(depth > 2, municipio, NULL)
        ) AS enclosing
    FROM groups
    WHERE total > 0
)
SELECT * EXCLUDE (enclosing), (total * 20000 + enclosing) // (2 * enclosing) / 100 AS porcentaje
FROM enclosed
