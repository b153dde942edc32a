WITH labels AS (
    SELECT
        departamento,
        unnest(['genero', 'grupo_etario', 'arma_medio', 'zona', 'franja_horaria']) AS dimension,
        unnest([genero, grupo_etario, arma_medio, zona, franja_horaria]) AS label
    FROM cleaned_reports
), counts AS (
    SELECT
        departamento,
        dimension,
        label,
        count(*) AS total,
        sum(count(*)) OVER (PARTITION BY dimension, departamento) AS in_department,
        sum(count(*)) OVER (PARTITION BY dimension, label) AS with_label,
        sum(count(*)) OVER (PARTITION BY dimension) AS kept
    FROM labels
    GROUP BY departamento, dimension, label
)
SELECT
    departamento,
    dimension,
    label,
    total,
    (total * 20000 + in_department) // (2 * in_department) / 100 AS porcentaje,
    (with_label * 20000 + kept) // (2 * kept) / 100 AS porcentaje_nacional
FROM counts
