WITH levelled AS (
    SELECT *, list_position(['BAJO', 'MEDIO', 'ALTO', 'CRITICO'], nivel_riesgo) AS level
    FROM sensor_readings
), observations AS (
    SELECT sensor_id, event_epoch, arg_max(nivel_riesgo, level) AS from_level
    FROM levelled
    WHERE sensor_id IS NOT NULL AND event_epoch IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT
        from_level,
        lead(from_level) OVER timeline AS to_level,
        lead(event_epoch) OVER timeline - event_epoch AS seconds
    FROM observations
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY event_epoch)
)
SELECT
    from_level,
    to_level,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS probability,
    avg(seconds) AS mean_seconds
FROM steps
WHERE to_level IS NOT NULL
GROUP BY from_level, to_level
