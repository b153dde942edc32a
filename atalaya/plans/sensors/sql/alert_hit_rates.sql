WITH thefts AS (
    SELECT departamento, municipio, epoch(fecha + TRY_CAST(hora_hecho AS TIME)) + 5 * 3600 AS moment
    FROM cleaned_reports
    WHERE regexp_full_match(hora_hecho, '([01]\d|2[0-3]):[0-5]\d')
)
SELECT
    tipo_evento,
    nivel_riesgo,
    count(*) AS total_eventos,
    count(*) FILTER (moment - event_epoch <= 21600) AS followed_by_theft,
    followed_by_theft / total_eventos AS hit_rate
FROM sensor_readings AS reading
ASOF LEFT JOIN thefts
    ON thefts.departamento = reading.departamento AND thefts.municipio = reading.municipio
        AND event_epoch <= moment
WHERE nivel_riesgo IN ('BAJO', 'MEDIO', 'ALTO', 'CRITICO') AND event_epoch IS NOT NULL
    AND reading.departamento IS NOT NULL AND reading.municipio IS NOT NULL
GROUP BY tipo_evento, nivel_riesgo
