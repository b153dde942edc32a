WITH ranked AS (
    SELECT
        departamento,
        municipio,
        count(*) AS total,
        (row_number() OVER ranking)::INT AS ordinal,
        (sum(count(*)) OVER ranking)::BIGINT AS running_total,
        sum(count(*)) OVER () AS kept
    FROM cleaned_reports
    GROUP BY departamento, municipio
    WINDOW ranking AS (ORDER BY count(*) DESC, departamento, municipio)
)
SELECT
    * EXCLUDE (kept),
    (running_total * 20000 + kept) // (2 * kept) / 100 AS running_pct,
    (running_total - total) * 5 < kept * 4 AS in_core
FROM ranked
