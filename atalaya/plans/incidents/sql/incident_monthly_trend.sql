WITH months AS (
    SELECT departamento, anio, mes, anio * 12 + mes AS number, count(*) AS total
    FROM cleaned_reports
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.departamento,
    own.anio,
    own.mes,
    own.total,
    coalesce(last_month.total, 0) AS prev_month,
    coalesce(last_year.total, 0) AS prev_year,
    100 * (own.total - last_month.total) / last_month.total AS change_month_pct,
    100 * (own.total - last_year.total) / last_year.total AS change_year_pct,
    sum(own.total) OVER (PARTITION BY own.departamento, own.anio ORDER BY own.mes)::BIGINT
        AS year_to_date
FROM months AS own
LEFT JOIN months AS last_month
    ON last_month.departamento = own.departamento AND last_month.number = own.number - 1
LEFT JOIN months AS last_year
    ON last_year.departamento = own.departamento AND last_year.number = own.number - 12
