SELECT * EXCLUDE (msg_value, readable, window_start) FROM decoded_messages
