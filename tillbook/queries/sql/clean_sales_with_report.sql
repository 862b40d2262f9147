SELECT * EXCLUDE (received_on) FROM {{clean}}
