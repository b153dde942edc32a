SELECT * REPLACE (
    coalesce(departamento, 'NO ESPECIFICADO') AS departamento,
    coalesce(genero, 'NO ESPECIFICADO') AS genero
)
FROM theft_reports
