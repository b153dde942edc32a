SELECT departamento, anio, mes, count(*) AS total_hurtos FROM cleaned_records GROUP BY ALL
