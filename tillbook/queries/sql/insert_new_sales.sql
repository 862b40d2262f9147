SELECT * FROM stored_sales UNION ALL SELECT * FROM {{batch|first_per_id|unseen}}
