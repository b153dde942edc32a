WITH names AS (
    SELECT file_id, lower(unnest(fields)) AS name, generate_subscripts(fields, 1) AS place
    FROM csv_fields
    WHERE line_no = 1
), usable AS (
    SELECT file_id, list(place ORDER BY name = 'cantidad', name) AS places
    FROM names
    WHERE name IN (
        'arma_medio', 'departamento', 'fecha_hecho', 'genero', 'grupo_etario', 'hora_hecho',
        'municipio', 'zona', 'cantidad'
    )
    GROUP BY file_id
    HAVING count(*) = count(DISTINCT name) AND count(*) FILTER (name != 'cantidad') = 8
), bound AS (
    SELECT
        file_id,
        line_no,
        fields[places[2]] AS departamento,
        fields[places[7]] AS municipio,
        fields[places[3]] AS fecha_hecho,
        fields[places[6]] AS hora_hecho,
        fields[places[4]] AS genero,
        fields[places[5]] AS grupo_etario,
        fields[places[1]] AS arma_medio,
        fields[places[8]] AS zona,
        CASE WHEN regexp_full_match(fields[places[9]], '[+-]?\d+')
            THEN TRY_CAST(fields[places[9]] AS INT) END AS cantidad,
        CASE WHEN regexp_full_match(hora_hecho[:2], ' ?[+-]?\d+ ?')
            THEN TRY_CAST(hora_hecho[:2] AS INT) END AS hora_int
    FROM csv_fields
    JOIN usable USING (file_id)
    WHERE line_no > 1
)
SELECT
    * EXCLUDE (hora_int),
    CASE WHEN regexp_full_match(fecha_hecho, '\d{4}-\d\d-\d\d') AND fecha_hecho >= '0001'
        THEN TRY_CAST(fecha_hecho AS DATE) END AS fecha,
    CASE
        WHEN hora_int BETWEEN 6 AND 11 THEN 'MAÑANA'
        WHEN hora_int BETWEEN 12 AND 17 THEN 'TARDE'
        WHEN hora_int BETWEEN 18 AND 21 THEN 'NOCHE'
        ELSE 'MADRUGADA'
    END AS franja_horaria
FROM bound
WHERE departamento IS NOT NULL AND municipio IS NOT NULL AND genero IS NOT NULL
