WITH used AS (
    SELECT *, list_position(['BAJO', 'MEDIO', 'ALTO', 'CRITICO'], nivel_riesgo) AS level
    FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND level IS NOT NULL
)
SELECT
    msg_partition,
    msg_offset,
    sensor_id,
    lag(kafka_timestamp, 2) OVER timeline AS first_at,
    kafka_timestamp AS last_at,
    lag(nivel_riesgo, 2) OVER timeline AS from_level,
    nivel_riesgo AS to_level
FROM used
WINDOW timeline AS (PARTITION BY sensor_id ORDER BY kafka_timestamp, msg_partition, msg_offset)
QUALIFY lag(level, 2) OVER timeline < lag(level) OVER timeline
    AND lag(level) OVER timeline < level
    AND last_at <= first_at + INTERVAL 5 MINUTE
