WITH sensed AS (
    SELECT
        departamento,
        municipio,
        make_timestamp((event_epoch - 5 * 3600) * 1000000)::DATE AS fecha,
        count(*) AS total_eventos,
        count(*) FILTER (nivel_riesgo IN ('ALTO', 'CRITICO')) AS alertas
    FROM sensor_readings
    WHERE departamento IS NOT NULL AND municipio IS NOT NULL AND event_epoch IS NOT NULL
    GROUP BY ALL
), thefts AS (
    SELECT departamento, municipio, fecha, count(*) AS total FROM cleaned_reports GROUP BY ALL
)
SELECT sensed.*, coalesce(total, 0) AS total_hurtos
FROM sensed
LEFT JOIN thefts USING (departamento, municipio, fecha)
