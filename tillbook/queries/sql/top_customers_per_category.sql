SELECT product_category, sale_year,
       row_number() OVER (market ORDER BY exact DESC, customer_id)::INT AS row_no,
       customer_id, exact::DOUBLE AS revenue, transactions,
       100 * revenue / nullif(sum(exact) OVER market, 0) AS share_pct
FROM (
    SELECT product_category, sale_year, customer_id, sum(total_amount::DECIMAL(28, 4)) AS exact,
           count(*) AS transactions
    FROM stored_sales GROUP BY ALL
)
WINDOW market AS (PARTITION BY product_category, sale_year)
QUALIFY row_no <= 10
