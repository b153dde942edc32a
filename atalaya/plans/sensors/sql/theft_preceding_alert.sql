WITH thefts AS (
    SELECT
        departamento,
        municipio,
        epoch(fecha + TRY_CAST(hora_hecho AS TIME))::BIGINT + 5 * 3600 AS theft_epoch,
        count(*) AS total_hurtos
    FROM cleaned_reports
    WHERE fecha IS NOT NULL AND regexp_full_match(hora_hecho, '([01]\d|2[0-3]):[0-5]\d')
    GROUP BY ALL
)
SELECT thefts.*, theft_epoch - event_epoch AS lead_seconds, sensor_id
FROM thefts
JOIN sensor_readings USING (departamento, municipio)
WHERE nivel_riesgo IN ('ALTO', 'CRITICO') AND lead_seconds BETWEEN 0 AND 21600
QUALIFY row_number() OVER (
    PARTITION BY departamento, municipio, theft_epoch ORDER BY lead_seconds, sensor_id NULLS LAST
) = 1
