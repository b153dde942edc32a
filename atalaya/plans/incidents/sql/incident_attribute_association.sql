WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS report FROM cleaned_reports
), labels AS (
    SELECT
        report,
        unnest(['arma_medio', 'departamento', 'franja_horaria', 'genero', 'grupo_etario', 'zona'])
            AS attribute,
        unnest([arma_medio, departamento, franja_horaria, genero, grupo_etario, zona]) AS label
    FROM numbered
), margins AS (
    SELECT attribute, label, count(*) AS total, count(*) OVER (PARTITION BY attribute) AS size
    FROM labels
    GROUP BY attribute, label
), observed AS (
    SELECT [a.attribute, a.label, b.attribute, b.label] AS cell, count(*) AS together
    FROM labels AS a
    JOIN labels AS b ON a.report = b.report AND a.attribute < b.attribute
    GROUP BY ALL
), cells AS (
    SELECT
        a.attribute AS attribute_a,
        b.attribute AS attribute_b,
        a.size AS r,
        b.size AS c,
        [a.attribute, a.label, b.attribute, b.label] AS cell,
        a.total * b.total / (SELECT count(*) FROM numbered) AS expected
    FROM margins AS a
    JOIN margins AS b ON a.attribute < b.attribute
)
SELECT
    attribute_a,
    attribute_b,
    sum((coalesce(together, 0) - expected) ** 2 / expected) AS chi_square,
    (r - 1) * (c - 1) AS degrees_of_freedom,
    sqrt(chi_square / (sum(together) * nullif(least(r, c) - 1, 0))) AS cramers_v
FROM cells
LEFT JOIN observed ON cells.cell IS NOT DISTINCT FROM observed.cell
GROUP BY attribute_a, attribute_b, r, c
