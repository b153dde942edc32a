SELECT
    sensor_id,
    make_timestamp(event_epoch * 1000000)::DATE AS fecha,
    count(*) AS total_eventos,
    count(*) FILTER (nivel_riesgo IN ('ALTO', 'CRITICO')) AS alertas,
    min(temperatura) AS temp_min,
    max(temperatura) AS temp_max,
    avg(temperatura) AS temp_promedio,
    avg(humedad) AS humedad_promedio
FROM sensor_readings
GROUP BY ALL
