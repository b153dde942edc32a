WITH used AS (
    SELECT * FROM sensor_readings WHERE latitud BETWEEN 1 AND 12 AND longitud BETWEEN -79 AND -67
), nearest AS (
    SELECT
        point.latitud,
        point.longitud,
        min({
            km: 2 * 6371 * asin(sqrt(
                sin(radians(centre.latitud - point.latitud) / 2) ** 2
                + cos(radians(centre.latitud)) * cos(radians(point.latitud))
                * sin(radians(centre.longitud - point.longitud) / 2) ** 2
            )),
            id: municipio_id
        }) AS best
    FROM (SELECT DISTINCT latitud, longitud FROM used) AS point
    JOIN municipalities AS centre ON centre.latitud IS NOT NULL AND centre.longitud IS NOT NULL
    GROUP BY ALL
)
SELECT
    sensor_id,
    municipio_id,
    count(*) AS readings,
    count(*) FILTER (
        used.departamento IS DISTINCT FROM centre.departamento
        OR used.municipio IS DISTINCT FROM centre.municipio
    ) AS named_otherwise,
    avg(best.km) AS mean_km
FROM used
JOIN nearest USING (latitud, longitud)
JOIN municipalities AS centre ON municipio_id = best.id
GROUP BY ALL
