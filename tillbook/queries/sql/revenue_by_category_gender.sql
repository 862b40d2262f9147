SELECT slice_id, product_category, gender, sum(total_amount) AS revenue
FROM {{slice_sales}}
GROUP BY ALL
