-- The rows whose id is not stored.
SELECT * FROM {{input}} ANTI JOIN stored_sales USING (transaction_id)
