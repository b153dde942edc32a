SELECT * REPLACE (
    upper(departamento) AS departamento,
    upper(municipio) AS municipio,
    upper(genero) AS genero,
    upper(grupo_etario) AS grupo_etario,
    upper(arma_medio) AS arma_medio,
    upper(zona) AS zona
)
FROM theft_reports
