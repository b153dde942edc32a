WITH arrivals AS (
    SELECT
        kafka_timestamp,
        max(kafka_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest_seen
    FROM sensor_messages
), counts AS (
    SELECT
        date_diff('minute', kafka_timestamp, newest_seen) AS allowance_minutes,
        count(*) AS messages,
        sum(count(*)) OVER () AS sent
    FROM arrivals
    GROUP BY allowance_minutes
)
SELECT
    allowance_minutes,
    messages,
    (sent - sum(messages) OVER (ORDER BY allowance_minutes))::BIGINT AS lost,
    (lost * 200000 + sent) // (2 * sent) / 1000 AS lost_pct
FROM counts
