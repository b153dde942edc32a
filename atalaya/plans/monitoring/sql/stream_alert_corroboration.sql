SELECT msg_partition, msg_offset, kafka_timestamp, sensor_id, departamento, municipio, tipo_evento
FROM decoded_messages AS own
WHERE nivel_riesgo = 'CRITICO' AND EXISTS (
    SELECT 1
    FROM decoded_messages AS other
    WHERE other.departamento = own.departamento AND other.municipio = own.municipio
        AND other.sensor_id <> own.sensor_id
        AND other.nivel_riesgo IN ('ALTO', 'CRITICO')
        AND other.kafka_timestamp >= own.kafka_timestamp - INTERVAL 2 MINUTE
        AND other.kafka_timestamp <= own.kafka_timestamp + INTERVAL 2 MINUTE
)
