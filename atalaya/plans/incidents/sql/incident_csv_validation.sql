WITH classes AS (
    SELECT
        file_id,
        CASE
            WHEN len(fields) <> 9 THEN 'bad_width'
            WHEN fields[1] IS NULL OR fields[2] IS NULL OR fields[5] IS NULL THEN 'incomplete'
            WHEN NOT regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') OR fields[3] < '0001'
                OR (fields[3] IS NOT NULL AND TRY_CAST(fields[3] AS DATE) IS NULL) THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[4], '([01]\d|2[0-3]):[0-5]\d') THEN 'bad_time'
            WHEN NOT regexp_full_match(fields[9], '[+-]?\d+')
                OR (fields[9] IS NOT NULL AND TRY_CAST(fields[9] AS INT) IS NULL)
                THEN 'bad_quantity'
            ELSE 'accepted'
        END AS class
    FROM csv_fields
    WHERE line_no > 1
), good_headers AS (
    SELECT file_id
    FROM theft_csv_lines
    WHERE line_no = 1 AND lower(ltrim(line_text, chr(65279))) = 'departamento,municipio,'
        || 'fecha_hecho,hora_hecho,genero,grupo_etario,arma_medio,zona,cantidad'
)
SELECT
    file_id,
    file_name,
    file_id IN (FROM good_headers) AS header_ok,
    count(class) AS records,
    count(*) FILTER (class = 'bad_width') AS bad_width,
    count(*) FILTER (class = 'incomplete') AS incomplete,
    count(*) FILTER (class = 'bad_date') AS bad_date,
    count(*) FILTER (class = 'bad_time') AS bad_time,
    count(*) FILTER (class = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (class = 'accepted') AS accepted
FROM theft_csv_files
LEFT JOIN classes USING (file_id)
GROUP BY file_id, file_name
