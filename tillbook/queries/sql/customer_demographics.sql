SELECT ['both', 'age_group', 'gender', 'total'][1 + grouping(sale.age_group, sale.gender)] AS breakdown,
       coalesce(sale.age_group, 'All') AS age_group, coalesce(sale.gender, 'All') AS gender,
       count(*) AS transactions, sum(quantity) AS units, sum(total_amount) AS revenue,
       count(DISTINCT customer_id) AS customers, revenue / customers AS revenue_per_customer
FROM stored_sales AS sale
GROUP BY CUBE (sale.age_group, sale.gender)
HAVING transactions > 0
