SELECT * FROM {{clean|first_per_id|unseen}}
