SELECT departamento, count(*) AS total_hurtos
FROM cleaned_reports
GROUP BY ALL
ORDER BY total_hurtos DESC, departamento
LIMIT 10
