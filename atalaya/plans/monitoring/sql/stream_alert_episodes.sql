WITH alerts AS (
    SELECT
        sensor_id,
        kafka_timestamp,
        nivel_riesgo,
        kafka_timestamp - lag(kafka_timestamp)
            OVER (PARTITION BY sensor_id ORDER BY kafka_timestamp) AS pause
    FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND nivel_riesgo IN ('ALTO', 'CRITICO')
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 5 MINUTE)
            OVER (PARTITION BY sensor_id ORDER BY kafka_timestamp) AS episode
    FROM alerts
)
SELECT
    sensor_id,
    min(kafka_timestamp) AS first_at,
    max(kafka_timestamp) AS last_at,
    count(*) AS alertas,
    count(*) FILTER (nivel_riesgo = 'CRITICO') AS criticos
FROM numbered
GROUP BY sensor_id, episode
