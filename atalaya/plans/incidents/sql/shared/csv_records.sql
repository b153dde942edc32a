-- The records of the delivered files, bound to the nine report fields by position.
SELECT
    file_id,
    line_no,
    fields[1] AS departamento,
    fields[2] AS municipio,
    fields[3] AS fecha_hecho,
    fields[4] AS hora_hecho,
    fields[5] AS genero,
    fields[6] AS grupo_etario,
    fields[7] AS arma_medio,
    fields[8] AS zona,
    CASE WHEN regexp_full_match(fields[9], '[+-]?\d+')
        THEN TRY_CAST(fields[9] AS INT) END AS cantidad
FROM csv_fields
WHERE line_no > 1
