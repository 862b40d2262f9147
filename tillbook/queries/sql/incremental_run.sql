SELECT * FROM {{insert_new_sales|summarised}} WHERE EXISTS (FROM {{batch}})
