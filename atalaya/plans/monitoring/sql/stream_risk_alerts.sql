SELECT * EXCLUDE (msg_partition, msg_offset, msg_value, readable, window_start)
FROM decoded_messages
WHERE nivel_riesgo IN ('ALTO', 'CRITICO')
