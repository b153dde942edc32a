WITH days AS (
    SELECT departamento, municipio, fecha, count(*) AS total
    FROM cleaned_reports
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, coalesce(sum(other.total), 0) / 28 AS baseline
FROM days AS own
LEFT JOIN days AS other
    ON other.departamento = own.departamento AND other.municipio = own.municipio
        AND abs(other.fecha - own.fecha) BETWEEN 1 AND 14
WHERE own.total >= 5
GROUP BY own.departamento, own.municipio, own.fecha, own.total
HAVING own.total * 7 >= coalesce(sum(other.total), 0)
