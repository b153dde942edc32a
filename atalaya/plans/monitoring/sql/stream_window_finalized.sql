SELECT
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    tipo_evento,
    count(*) AS total_eventos,
    avg(temperatura) AS temp_promedio,
    avg(humedad) AS humedad_promedio
FROM decoded_messages
WHERE window_end <= (SELECT max(kafka_timestamp) - INTERVAL 2 MINUTE FROM sensor_messages)
GROUP BY ALL
