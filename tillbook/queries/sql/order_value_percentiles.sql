SELECT product_category, count(*) AS transactions,
       quantile_cont(total_amount, 0.25) AS p25,
       quantile_cont(total_amount, 0.5) AS p50,
       quantile_cont(total_amount, 0.75) AS p75,
       quantile_cont(total_amount, 0.9) AS p90,
       quantile_cont(total_amount, 0.99) AS p99
FROM stored_sales
GROUP BY ALL
