SELECT *, count(*) AS copies FROM theft_reports GROUP BY ALL HAVING copies > 1
