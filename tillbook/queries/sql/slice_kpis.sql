WITH totals AS (
    SELECT slice_id, sum(total_amount) AS revenue, count(*) AS transactions,
           count(DISTINCT customer_id) AS customers
    FROM {{slice_sales}} GROUP BY ALL
), best AS (
    SELECT slice_id, product_category AS label
    FROM {{slice_sales}} GROUP BY slice_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY slice_id ORDER BY sum(total_amount::DECIMAL(28, 4)) DESC, product_category) = 1
)
SELECT slice_id, coalesce(totals.revenue, 0) AS revenue,
       coalesce(totals.transactions, 0) AS transactions,
       coalesce(totals.revenue / totals.transactions, 0) AS avg_order_value,
       coalesce(customers, 0) AS unique_customers, coalesce(label, 'N/A') AS top_category
FROM dashboard_slices LEFT JOIN totals USING (slice_id) LEFT JOIN best USING (slice_id)
