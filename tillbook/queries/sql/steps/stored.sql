-- The sales table, as the start of a chain.
SELECT * FROM stored_sales
