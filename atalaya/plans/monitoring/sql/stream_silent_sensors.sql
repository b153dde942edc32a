WITH pauses AS (
    SELECT
        sensor_id,
        kafka_timestamp AS silent_from,
        lead(kafka_timestamp) OVER (PARTITION BY sensor_id ORDER BY kafka_timestamp) AS back_at,
        max(kafka_timestamp) OVER () AS newest
    FROM (SELECT DISTINCT sensor_id, kafka_timestamp FROM decoded_messages)
)
SELECT
    sensor_id,
    silent_from,
    back_at,
    (epoch_us(coalesce(back_at, newest)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM pauses
WHERE sensor_id IS NOT NULL AND silent_seconds > 7200
