SELECT
    date_trunc('minute', make_timestamp(event_epoch * 1000000)) AS window_start,
    tipo_evento,
    count(*) AS total_eventos,
    count(*) FILTER (nivel_riesgo IN ('ALTO', 'CRITICO')) AS alertas,
    avg(temperatura::FLOAT) AS temp_promedio,
    avg(humedad::FLOAT) AS humedad_promedio
FROM sensor_readings
WHERE event_epoch IS NOT NULL
GROUP BY ALL
