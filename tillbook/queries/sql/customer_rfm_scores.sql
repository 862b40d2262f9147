WITH customers AS (
    SELECT customer_id,
           last(gender ORDER BY sale_ts, transaction_id) AS gender,
           last(age_group ORDER BY sale_ts, transaction_id) AS age_group,
           ((SELECT max(sale_ts)::DATE FROM stored_sales) - max(sale_ts)::DATE)::INT AS recency_days,
           count(*) AS transactions, sum(total_amount::DECIMAL(28, 4)) AS exact
    FROM stored_sales GROUP BY customer_id
)
SELECT * EXCLUDE (exact), exact::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY exact) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
