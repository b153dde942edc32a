WITH used AS (
    SELECT sensor_id, event_epoch, 'temperatura' AS measure, temperatura AS value
    FROM sensor_readings WHERE temperatura BETWEEN 15 AND 35
    UNION ALL
    SELECT sensor_id, event_epoch, 'humedad', humedad
    FROM sensor_readings WHERE humedad BETWEEN 40 AND 90
), observed AS (
    SELECT
        sensor_id, measure, floor(event_epoch / 3600)::BIGINT AS slot, count(*) AS readings,
        avg(value) AS mean
    FROM used
    WHERE sensor_id IS NOT NULL AND event_epoch IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(slot) OVER series - slot AS gap, lead(mean) OVER series AS next_mean
    FROM observed
    WINDOW series AS (PARTITION BY sensor_id, measure ORDER BY slot)
)
SELECT sensor_id, measure, make_timestamp(slot * 3600000000) AS hour_start, readings, mean AS value
FROM observed
UNION ALL
SELECT
    sensor_id, measure, make_timestamp((slot + step) * 3600000000), 0,
    (mean * (gap - step) + next_mean * step) / gap
FROM gaps
JOIN range(1, 6) AS steps(step) ON step < gap
WHERE gap <= 6
