SELECT genero, arma_medio, count(*) AS total
FROM cleaned_reports
GROUP BY ALL
ORDER BY total DESC, genero, arma_medio
LIMIT 10
