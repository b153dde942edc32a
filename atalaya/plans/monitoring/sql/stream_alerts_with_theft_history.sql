WITH thefts AS (
    SELECT departamento, municipio, count(*) AS total FROM cleaned_reports GROUP BY ALL
)
SELECT
    msg_partition,
    msg_offset,
    departamento,
    municipio,
    nivel_riesgo,
    municipio_id,
    coalesce(total, 0) AS total_hurtos,
    CASE WHEN poblacion > 0 THEN total_hurtos * 100000 / poblacion END AS rate_per_100k
FROM decoded_messages
LEFT JOIN thefts USING (departamento, municipio)
LEFT JOIN municipalities USING (departamento, municipio)
WHERE nivel_riesgo IN ('ALTO', 'CRITICO')
