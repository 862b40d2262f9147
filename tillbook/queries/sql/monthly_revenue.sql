SELECT slice_id, sale_year, sale_month, strftime(make_date(2000, sale_month, 1), '%b') AS month_name,
       sum(total_amount) AS revenue
FROM {{slice_sales}}
GROUP BY ALL
