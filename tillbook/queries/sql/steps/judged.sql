-- Each typed record with the first stage of cleaning that it fails, if any.
SELECT *,
       min(src_seq) OVER (
           PARTITION BY file_name, extra_fields, transaction_id, sale_ts, customer_id, gender, age,
                        product_category, quantity, price_per_unit, total_amount
       ) AS first_seq,
       concat_ws(',',
           if(transaction_id IS NULL, 'transaction_id', NULL),
           if(sale_ts IS NULL, 'sale_date', NULL),
           if(customer_id IS NULL, 'customer_id', NULL),
           if(gender IS NULL, 'gender', NULL),
           if(age IS NULL, 'age', NULL),
           if(product_category IS NULL, 'product_category', NULL),
           if(quantity IS NULL, 'quantity', NULL),
           if(price_per_unit IS NULL, 'price_per_unit', NULL),
           if(total_amount IS NULL, 'total_amount', NULL)) AS null_fields,
       concat_ws(',',
           if(age NOT BETWEEN 0 AND 120, 'age', NULL),
           if(quantity NOT BETWEEN 0 AND 1000, 'quantity', NULL),
           if(price_per_unit NOT BETWEEN 0 AND 100000, 'price_per_unit', NULL)) AS fields_out_of_range,
       CASE WHEN first_seq < src_seq THEN 'duplicate'
            WHEN null_fields <> '' THEN 'null_required'
            WHEN fields_out_of_range <> '' THEN 'business_rule' END AS drop_reason
FROM {{input}}
