SELECT grouping(sale.product_category) = 1 AS all_categories,
       coalesce(sale.product_category, 'All') AS product_category,
       grouping(sale.gender) = 1 AS all_genders,
       coalesce(sale.gender, 'All') AS gender,
       first.month::INT AS month_from, last.month::INT AS month_to,
       sum(total_amount) AS revenue, count(*) AS transactions, avg(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM stored_sales AS sale
JOIN range(1, 13) AS first(month) ON first.month <= sale_month
JOIN range(1, 13) AS last(month) ON sale_month <= last.month
GROUP BY first.month, last.month, CUBE (sale.product_category, sale.gender)
