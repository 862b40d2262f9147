SELECT src_seq, transaction_id, sale_ts, customer_id, gender, age, product_category, quantity,
       price_per_unit, total_amount
FROM {{raw_feed|typed}}
