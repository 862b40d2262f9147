SELECT row_number() OVER (ORDER BY sum(quantity::DECIMAL(28, 4)) DESC, product_category)::INT AS row_no,
       product_category, sum(quantity::DECIMAL(28, 4))::DOUBLE AS total_quantity
FROM {{clean|first_per_id}}
GROUP BY product_category
QUALIFY row_no <= 5
