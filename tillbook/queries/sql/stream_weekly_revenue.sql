SELECT sale_ts::DATE - back::INT AS window_start, sale_ts::DATE - back::INT + 7 AS window_end,
       product_category, count(*) AS transactions, sum(quantity) AS units,
       sum(total_amount) AS revenue
FROM stored_sales, range(7) AS days(back)
GROUP BY ALL
