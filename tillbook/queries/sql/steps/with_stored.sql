-- The sales table with the rows added.
SELECT * FROM stored_sales UNION ALL SELECT * FROM {{input}}
