-- Each spelling of a place with the closest catalogue entry of its department.
WITH spellings AS (
    SELECT departamento, municipio, count(*) AS reports
    FROM theft_reports
    WHERE departamento IS NOT NULL AND municipio IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT
        written.departamento,
        written.municipio,
        municipio_id,
        levenshtein(
            strip_accents(upper(trim(written.municipio))),
            strip_accents(upper(trim(listed.municipio)))
        )::INT AS edits
    FROM spellings AS written
    JOIN municipalities AS listed
        ON strip_accents(upper(trim(written.departamento)))
            = strip_accents(upper(trim(listed.departamento)))
    WHERE edits <= 2
)
SELECT departamento, municipio, reports, municipio_id, edits
FROM spellings
LEFT JOIN candidates USING (departamento, municipio)
QUALIFY row_number() OVER (PARTITION BY departamento, municipio ORDER BY edits, municipio_id) = 1
