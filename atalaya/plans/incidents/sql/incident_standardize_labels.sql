WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY genero) AS same_genero,
        count(*) OVER (PARTITION BY grupo_etario) AS same_grupo_etario,
        count(*) OVER (PARTITION BY arma_medio) AS same_arma_medio,
        count(*) OVER (PARTITION BY zona) AS same_zona
    FROM theft_reports
    LEFT JOIN matched_places USING (departamento, municipio)
)
SELECT
    coalesce(listed.departamento, counted.departamento) AS departamento,
    coalesce(listed.municipio, counted.municipio) AS municipio,
    fecha_hecho,
    hora_hecho,
    first_value(genero) OVER (
        PARTITION BY strip_accents(upper(trim(genero)))
        ORDER BY same_genero DESC, genero
    ) AS genero,
    first_value(grupo_etario) OVER (
        PARTITION BY strip_accents(upper(trim(grupo_etario)))
        ORDER BY same_grupo_etario DESC, grupo_etario
    ) AS grupo_etario,
    first_value(arma_medio) OVER (
        PARTITION BY strip_accents(upper(trim(arma_medio)))
        ORDER BY same_arma_medio DESC, arma_medio
    ) AS arma_medio,
    first_value(zona) OVER (
        PARTITION BY strip_accents(upper(trim(zona)))
        ORDER BY same_zona DESC, zona
    ) AS zona,
    cantidad,
    municipio_id
FROM counted
LEFT JOIN municipalities AS listed USING (municipio_id)
