SELECT departamento, count(*) AS total_hurtos FROM cleaned_reports GROUP BY ALL
