WITH used AS (
    SELECT * FROM cleaned_reports WHERE arma_medio IS NOT NULL
), rules AS (
    SELECT
        departamento, genero, grupo_etario, zona, franja_horaria, arma_medio, count(*) AS support
    FROM used
    GROUP BY arma_medio, CUBE (departamento, genero, grupo_etario, zona, franja_horaria)
    HAVING (grouping(grupo_etario) = 1 OR grupo_etario IS NOT NULL)
        AND (grouping(zona) = 1 OR zona IS NOT NULL)
), measured AS (
    SELECT
        *,
        sum(support) OVER (PARTITION BY departamento, genero, grupo_etario, zona, franja_horaria)
            AS matching,
        max(support) OVER (PARTITION BY arma_medio) AS with_weapon,
        (SELECT count(*) FROM used)::HUGEINT AS n
    FROM rules
)
SELECT
    * EXCLUDE (matching, with_weapon, n),
    support / matching AS confidence,
    support / matching / (with_weapon / n) AS lift
FROM measured
WHERE support * 500 >= n AND 4 * support * n >= 5 * matching * with_weapon
