-- Every message with its minute and the members of its payload; a mistyped number is null.
WITH parsed AS (
    SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS anything FROM sensor_messages
), objects AS (
    SELECT *, CASE WHEN json_type(anything) = 'OBJECT' THEN anything END AS payload FROM parsed
)
SELECT
    msg_partition,
    msg_offset,
    msg_value,
    payload IS NOT NULL AS readable,
    date_trunc('minute', kafka_timestamp) AS window_start,
    try(decode(msg_key)) AS event_key,
    kafka_timestamp,
    CASE WHEN json_type(payload, 'sensor_id') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(payload ->> 'sensor_id' AS INT) END AS sensor_id,
    CASE WHEN json_type(payload, 'timestamp') IN ('UBIGINT', 'BIGINT')
        THEN TRY_CAST(payload ->> 'timestamp' AS BIGINT) END AS "timestamp",
    payload ->> 'datetime' AS datetime,
    payload ->> 'departamento' AS departamento,
    payload ->> 'municipio' AS municipio,
    payload ->> 'tipo_evento' AS tipo_evento,
    payload ->> 'zona' AS zona,
    CASE WHEN json_type(payload, 'latitud') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(payload ->> 'latitud' AS FLOAT) END AS latitud,
    CASE WHEN json_type(payload, 'longitud') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(payload ->> 'longitud' AS FLOAT) END AS longitud,
    payload ->> 'nivel_riesgo' AS nivel_riesgo,
    CASE WHEN json_type(payload, 'temperatura') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(payload ->> 'temperatura' AS FLOAT) END AS temperatura,
    CASE WHEN json_type(payload, 'humedad') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN TRY_CAST(payload ->> 'humedad' AS FLOAT) END AS humedad
FROM objects
