SELECT
    window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    departamento,
    count(*) AS total_eventos,
    avg(temperatura) AS temp_promedio
FROM decoded_messages
GROUP BY ALL
