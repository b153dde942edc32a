SELECT
    sensor_id,
    kafka_timestamp AS last_seen,
    departamento, municipio, tipo_evento, nivel_riesgo, temperatura, humedad,
    count(*) OVER (PARTITION BY sensor_id) AS messages
FROM decoded_messages
WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY kafka_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
