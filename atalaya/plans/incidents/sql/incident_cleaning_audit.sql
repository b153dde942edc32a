SELECT
    count(*) AS rows_in,
    count(*) - (SELECT count(*) FROM cleaned_reports) AS rows_removed,
    (SELECT count(*) FROM cleaned_reports) AS rows_kept,
    count(*) - count(departamento) AS null_departamento,
    count(*) - count(municipio) AS null_municipio,
    count(*) - count(genero) AS null_genero,
    (SELECT count(*) FROM cleaned_reports WHERE fecha IS NULL) AS kept_without_date,
    (
        SELECT count(*) FROM cleaned_reports WHERE coalesce(hora_int, -1) NOT BETWEEN 0 AND 23
    ) AS kept_without_hour
FROM theft_reports
