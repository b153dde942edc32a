-- What the three feeds of the monitor deliver, by feed, minute and label.
SELECT
    'eventos_por_tipo' AS feed,
    window_start,
    tipo_evento AS label,
    count(*) AS total_eventos,
    avg(temperatura) AS temp_promedio,
    avg(humedad) AS humedad_promedio
FROM decoded_messages
GROUP BY window_start, tipo_evento
UNION ALL
SELECT 'stats_departamento', window_start, departamento, count(*), avg(temperatura), NULL
FROM decoded_messages
GROUP BY window_start, departamento
UNION ALL
SELECT 'alertas_riesgo', window_start, nivel_riesgo, count(*), NULL, NULL
FROM decoded_messages
WHERE nivel_riesgo IN ('ALTO', 'CRITICO')
GROUP BY window_start, nivel_riesgo
