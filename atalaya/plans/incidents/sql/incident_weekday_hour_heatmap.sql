WITH used AS (
    SELECT departamento, dia_semana, hora_int AS hora, fecha
    FROM cleaned_reports
    WHERE fecha IS NOT NULL AND hora_int BETWEEN 0 AND 23
), departments AS (
    SELECT departamento, count(*) AS in_department FROM used GROUP BY ALL
), weekdays AS (
    SELECT *, unnest(range(1, 8))::INT AS dia_semana FROM departments
), grid AS (
    SELECT *, unnest(range(24))::INT AS hora FROM weekdays
)
SELECT
    departamento,
    dia_semana,
    hora,
    count(fecha) AS total,
    (total * 20000 + in_department) // (2 * in_department) / 100 AS porcentaje
FROM grid
LEFT JOIN used USING (departamento, dia_semana, hora)
GROUP BY departamento, dia_semana, hora, in_department
