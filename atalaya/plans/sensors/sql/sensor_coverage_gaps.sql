WITH fixes AS (
    SELECT DISTINCT sensor_id, radians(latitud) AS north, radians(longitud) AS east
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND latitud BETWEEN 1 AND 12 AND longitud BETWEEN -79 AND -67
), distances AS (
    SELECT
        municipio_id,
        sensor_id,
        2 * 6371 * asin(sqrt(
            sin((north - radians(latitud)) / 2) ** 2
            + cos(north) * cos(radians(latitud)) * sin((east - radians(longitud)) / 2) ** 2
        )) AS km
    FROM municipalities
    LEFT JOIN fixes ON true
    WHERE latitud IS NOT NULL AND longitud IS NOT NULL
), covered AS (
    SELECT
        municipio_id, count(DISTINCT sensor_id) FILTER (km <= 10) AS sensors, min(km) AS nearest_km
    FROM distances
    GROUP BY municipio_id
), thefts AS (
    SELECT municipio_id, count(genero) AS thefts
    FROM theft_reports
    JOIN matched_places USING (departamento, municipio)
    GROUP BY municipio_id
)
SELECT
    covered.*,
    coalesce(thefts, 0) AS total_hurtos,
    CASE WHEN sensors = 0 THEN row_number() OVER (
        PARTITION BY sensors ORDER BY coalesce(thefts, 0) DESC, municipio_id
    ) END::INT AS gap_ordinal
FROM covered
LEFT JOIN thefts USING (municipio_id)
