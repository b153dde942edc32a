WITH screened AS (
    SELECT
        *,
        make_timestamp(event_epoch * 1000000)::DATE AS fecha,
        nivel_riesgo IN ('ALTO', 'CRITICO') AS is_alert,
        EXISTS (
            FROM sensor_repairs AS repair
            WHERE repair.sensor_id = reading.sensor_id
                AND epoch_us(fault_from) <= event_epoch * 1000000
                AND (fault_until IS NULL OR epoch_us(fault_until) > event_epoch * 1000000)
        ) AS is_suspect
    FROM sensor_readings AS reading
)
SELECT
    departamento,
    fecha,
    count(*) FILTER (NOT is_suspect) AS trusted,
    count(*) FILTER (is_suspect) AS suspect,
    count(*) FILTER (NOT is_suspect AND is_alert) AS alertas_trusted,
    count(*) FILTER (is_suspect AND is_alert) AS alertas_suspect,
    avg(temperatura) FILTER (NOT is_suspect) AS temp_promedio,
    avg(humedad) FILTER (NOT is_suspect) AS humedad_promedio
FROM screened
GROUP BY departamento, fecha
