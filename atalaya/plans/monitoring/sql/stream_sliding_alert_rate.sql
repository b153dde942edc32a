WITH windowed AS (
    SELECT window_start - to_minutes(unnest(range(5))) AS window_start, departamento, nivel_riesgo
    FROM decoded_messages
)
SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    departamento,
    count(*) AS total_eventos,
    count(*) FILTER (nivel_riesgo IN ('ALTO', 'CRITICO')) AS alertas,
    alertas / total_eventos AS alert_rate
FROM windowed
GROUP BY window_start, departamento
