WITH latest AS (
    SELECT * EXCLUDE (src_seq, received_on) FROM {{clean}}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq DESC) = 1
)
SELECT l.*,
       CASE WHEN s.transaction_id IS NULL THEN 'inserted'
            WHEN l.sale_ts = s.sale_ts AND l.customer_id = s.customer_id AND l.gender = s.gender
                 AND l.age = s.age AND l.product_category = s.product_category
                 AND l.quantity = s.quantity AND l.price_per_unit = s.price_per_unit THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM latest AS l LEFT JOIN stored_sales AS s ON l.transaction_id = s.transaction_id
UNION ALL
SELECT *, 'unchanged' FROM stored_sales ANTI JOIN latest USING (transaction_id)
