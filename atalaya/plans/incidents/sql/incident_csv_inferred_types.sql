WITH header AS (
    SELECT file_id, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS column_name
    FROM csv_fields
    WHERE line_no = 1
), cells AS (
    SELECT header.*, record.line_no, record.fields[ordinal] AS cell
    FROM header
    LEFT JOIN csv_fields AS record ON record.file_id = header.file_id AND record.line_no > 1
), fits AS (
    SELECT
        *,
        regexp_full_match(cell, '[+-]?\d+') AS whole,
        regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' AS dashed
    FROM cells
)
SELECT
    file_id,
    ordinal::INT AS ordinal,
    coalesce(column_name, '') AS column_name,
    CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(whole) AND count(TRY_CAST(cell AS INT)) = count(cell) THEN 'int'
        WHEN bool_and(whole) AND count(TRY_CAST(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
        WHEN bool_and(dashed) AND count(TRY_CAST(cell AS DATE)) = count(cell) THEN 'date'
        WHEN bool_and(regexp_full_match(cell, '([01]\d|2[0-3]):[0-5]\d')) THEN 'time'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS records,
    count(cell) AS non_null
FROM fits
GROUP BY 1, 2, 3
