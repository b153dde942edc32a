WITH cells AS (
    SELECT
        floor(latitud * 20)::INT AS cell_row,
        floor(longitud * 20)::INT AS cell_col,
        count(*) AS total_eventos,
        count(*) FILTER (nivel_riesgo IN ('ALTO', 'CRITICO')) AS alertas,
        count(DISTINCT sensor_id) AS sensors
    FROM sensor_readings
    WHERE latitud BETWEEN 1 AND 12 AND longitud BETWEEN -79 AND -67
    GROUP BY ALL
)
SELECT own.*, sum(other.alertas)::BIGINT AS alertas_nearby
FROM cells AS own
JOIN cells AS other
    ON other.cell_row BETWEEN own.cell_row - 1 AND own.cell_row + 1
        AND other.cell_col BETWEEN own.cell_col - 1 AND own.cell_col + 1
GROUP BY ALL
