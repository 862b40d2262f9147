SELECT slice_id, sale_month, strftime(make_date(2000, sale_month, 1), '%b') AS month_name,
       product_category, sum(quantity) AS units
FROM {{slice_sales}}
GROUP BY ALL
