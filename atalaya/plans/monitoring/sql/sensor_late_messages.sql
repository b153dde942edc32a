SELECT
    msg_partition,
    msg_offset,
    kafka_timestamp,
    date_trunc('minute', kafka_timestamp) AS window_start,
    max(kafka_timestamp) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen,
    (epoch_us(newest_seen) - epoch_us(kafka_timestamp)) / 1e6 AS behind_seconds
FROM sensor_messages
QUALIFY window_start + INTERVAL 1 MINUTE <= newest_seen - INTERVAL 2 MINUTE
