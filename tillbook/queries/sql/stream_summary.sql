SELECT * EXCLUDE (run_timestamp) FROM {{clean|first_per_id|summarised}}
