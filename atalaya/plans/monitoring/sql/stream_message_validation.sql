SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT readable THEN 'unreadable'
        WHEN sensor_id IS NULL OR coalesce(departamento, '') = ''
            OR coalesce(tipo_evento, '') = '' OR coalesce(nivel_riesgo, '') = '' THEN 'incomplete'
        WHEN event_key IS DISTINCT FROM tipo_evento THEN 'wrong_key'
        WHEN nivel_riesgo NOT IN ('BAJO', 'MEDIO', 'ALTO', 'CRITICO') THEN 'unknown_risk'
        WHEN latitud NOT BETWEEN 1 AND 12 OR longitud NOT BETWEEN -79 AND -67
            OR temperatura NOT BETWEEN 15 AND 35 OR humedad NOT BETWEEN 40 AND 90
            THEN 'out_of_range'
        ELSE 'ok'
    END AS verdict
FROM decoded_messages
