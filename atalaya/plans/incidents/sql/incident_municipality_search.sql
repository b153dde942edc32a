SELECT
    departamento, municipio, fecha_hecho, hora_hecho, genero, grupo_etario, arma_medio, zona,
    cantidad
FROM cleaned_reports
WHERE contains(upper(municipio), 'BOGOTÁ')
