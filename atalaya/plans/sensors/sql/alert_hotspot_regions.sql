WITH RECURSIVE hot AS (
    SELECT [floor(latitud * 100)::INT, floor(longitud * 100)::INT] AS cell, count(*) AS alertas
    FROM sensor_readings
    WHERE nivel_riesgo IN ('ALTO', 'CRITICO')
        AND latitud BETWEEN 1 AND 12 AND longitud BETWEEN -79 AND -67
    GROUP BY ALL
    HAVING alertas >= 3
), touching AS (
    SELECT own.cell, other.cell AS neighbour
    FROM hot AS own
    JOIN hot AS other
        ON other.cell[1] BETWEEN own.cell[1] - 1 AND own.cell[1] + 1
            AND other.cell[2] BETWEEN own.cell[2] - 1 AND own.cell[2] + 1
), reachable (cell, reached) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT reachable.cell, neighbour FROM reachable JOIN touching ON touching.cell = reached
), regions AS (
    SELECT cell, min(reached) AS region FROM reachable GROUP BY ALL
)
SELECT
    cell[1] AS cell_row,
    cell[2] AS cell_col,
    alertas,
    region[1] AS region_row,
    region[2] AS region_col,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(alertas) OVER (PARTITION BY region)::BIGINT AS region_alertas
FROM hot
JOIN regions USING (cell)
