WITH counts AS (
    SELECT date_trunc('hour', kafka_timestamp) AS hour, municipio, departamento, count(*) AS alertas
    FROM decoded_messages
    WHERE nivel_riesgo IN ('ALTO', 'CRITICO') AND departamento IS NOT NULL AND municipio IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour AS window_start,
    row_number() OVER (PARTITION BY hour ORDER BY alertas DESC, municipio, departamento)::INT
        AS ordinal,
    municipio,
    departamento,
    alertas
FROM counts
QUALIFY ordinal <= 10
