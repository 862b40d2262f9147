-- The four summary metrics, as of 2025-04-01 08:00.
SELECT *, TIMESTAMP '2025-04-01 08:00:00' AS run_timestamp
FROM (
    SELECT sale_ts::DATE AS summary_date, 'daily_total_revenue' AS metric, 'all' AS dimension,
           sum(total_amount) AS metric_value
    FROM {{input}} GROUP BY sale_ts::DATE
    UNION ALL
    SELECT DATE '2025-04-01', 'top_selling_category_quantity', product_category, sum(quantity)
    FROM {{input}} GROUP BY product_category
    UNION ALL
    SELECT DATE '2025-04-01', 'revenue_by_gender', gender, sum(total_amount)
    FROM {{input}} GROUP BY gender
    UNION ALL
    SELECT DATE '2025-04-01', 'revenue_by_category', product_category, sum(total_amount)
    FROM {{input}} GROUP BY product_category
)
