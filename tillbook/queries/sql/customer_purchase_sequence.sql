SELECT transaction_id, customer_id,
       row_number() OVER history AS purchase_no,
       (sale_ts::DATE - lag(sale_ts::DATE) OVER history)::INT AS days_since_previous,
       sum(total_amount) OVER history AS running_revenue,
       count(*) OVER (
           PARTITION BY customer_id ORDER BY sale_ts::DATE
           RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ) AS sales_prior_30_days
FROM stored_sales
WINDOW history AS (PARTITION BY customer_id ORDER BY sale_ts, transaction_id)
