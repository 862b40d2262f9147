WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(sale_ts))::DATE AS cohort_month
          FROM stored_sales GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_ts)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount) AS revenue
FROM stored_sales JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
