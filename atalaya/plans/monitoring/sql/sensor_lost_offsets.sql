SELECT
    msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER arrival - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    kafka_timestamp AS time_before,
    lead(kafka_timestamp) OVER arrival AS time_after
FROM sensor_messages
WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
