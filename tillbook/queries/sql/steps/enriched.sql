-- The records that pass, in the form of the sales table.
SELECT src_seq, received_on, transaction_id, sale_ts, customer_id, clean_gender AS gender, age,
       clean_category AS product_category, quantity, price_per_unit,
       quantity * price_per_unit AS total_amount,
       CASE WHEN age < 18 THEN '<18'
            WHEN age BETWEEN 18 AND 25 THEN '18-25'
            WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45'
            WHEN age BETWEEN 46 AND 60 THEN '46-60'
            ELSE '60+' END AS age_group,
       month(sale_ts)::INT AS sale_month,
       year(sale_ts)::INT AS sale_year
FROM {{input}}
WHERE drop_reason IS NULL
