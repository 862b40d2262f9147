SELECT customer_id, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts,
       count(*) AS transactions, sum(total_amount) AS revenue,
       count(DISTINCT product_category)::INT AS category_count,
       last(product_category ORDER BY sale_ts, transaction_id) AS last_category
FROM stored_sales
GROUP BY ALL
