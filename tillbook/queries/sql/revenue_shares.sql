SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY slice_id, breakdown), 0) AS share_pct
FROM (
    SELECT slice_id, 'product_category' AS breakdown, product_category AS label,
           sum(total_amount) AS revenue
    FROM {{slice_sales}} GROUP BY ALL
    UNION ALL
    SELECT slice_id, 'gender', gender, sum(total_amount) FROM {{slice_sales}} GROUP BY ALL
)
