SELECT
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    sensor_id,
    count(*) AS total_eventos,
    avg(temperatura) AS temp_promedio,
    avg(humedad) AS humedad_promedio
FROM decoded_messages
GROUP BY ALL
