SELECT
    window_start,
    departamento,
    count(*) AS total_eventos,
    count(*) FILTER (kafka_timestamp < TIMESTAMP '2024-12-21 00:00:30') AS backfilled,
    avg(temperatura) AS temp_promedio
FROM decoded_messages
GROUP BY ALL
