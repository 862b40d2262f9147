WITH calendar AS (
    SELECT unnest(generate_series(min(sale_ts)::DATE, max(sale_ts)::DATE, INTERVAL 1 DAY))::DATE AS sale_day
    FROM stored_sales
), daily AS (
    SELECT product_category, sale_day, coalesce(sum(total_amount), 0) AS revenue,
           count(total_amount) AS transactions
    FROM (FROM calendar, (SELECT DISTINCT product_category FROM stored_sales))
    LEFT JOIN (SELECT *, sale_ts::DATE AS sale_day FROM stored_sales) USING (product_category, sale_day)
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS mean_7_days,
       avg(revenue) OVER (by_day ROWS 27 PRECEDING) AS mean_28_days
FROM daily
WINDOW by_day AS (PARTITION BY product_category ORDER BY sale_day)
