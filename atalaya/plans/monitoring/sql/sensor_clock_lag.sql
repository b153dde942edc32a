WITH lags AS (
    SELECT sensor_id, floor(epoch(kafka_timestamp))::BIGINT - "timestamp" AS seconds
    FROM decoded_messages
    WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT
    sensor_id,
    count(*) AS messages,
    min(seconds) AS min_lag,
    median(seconds) AS median_lag,
    max(seconds) AS max_lag,
    abs(median_lag) > 120 AS clock_off
FROM lags
GROUP BY sensor_id
