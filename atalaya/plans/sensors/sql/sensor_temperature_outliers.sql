WITH centred AS (
    SELECT
        sensor_id,
        event_epoch,
        temperatura,
        median(temperatura) OVER (PARTITION BY sensor_id) AS temp_median
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND temperatura IS NOT NULL
), spread AS (
    SELECT *, median(abs(temperatura - temp_median)) OVER (PARTITION BY sensor_id) AS temp_mad
    FROM centred
)
SELECT *, 0.6745 * (temperatura - temp_median) / temp_mad AS score
FROM spread
WHERE temp_mad > 0 AND abs(score) > 3.5
