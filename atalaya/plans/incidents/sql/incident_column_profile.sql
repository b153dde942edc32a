WITH listed (ordinal, column_name) AS (
    VALUES (1, 'departamento'), (2, 'municipio'), (3, 'fecha_hecho'), (4, 'hora_hecho'),
        (5, 'genero'), (6, 'grupo_etario'), (7, 'arma_medio'), (8, 'zona'), (9, 'cantidad')
), cells AS (
    SELECT
        unnest(range(1, 10)) AS ordinal,
        unnest([
            departamento, municipio, fecha_hecho, hora_hecho, genero, grupo_etario, arma_medio,
            zona, cantidad::VARCHAR
        ]) AS cell
    FROM cleaned_reports
), counts AS (
    SELECT ordinal, cell, count(*) AS total FROM cells GROUP BY ALL
)
SELECT
    column_name,
    listed.ordinal,
    CASE WHEN column_name = 'cantidad' THEN 'int' ELSE 'string' END AS data_type,
    coalesce(sum(total), 0)::BIGINT AS total_rows,
    coalesce(sum(total) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
    count(cell) AS distinct_values,
    first(cell ORDER BY total DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(total) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM listed
LEFT JOIN counts USING (ordinal)
GROUP BY column_name, listed.ordinal
