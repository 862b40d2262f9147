WITH marked AS (
    SELECT *, [gender, age_group] IS DISTINCT FROM lag([gender, age_group]) OVER (
        PARTITION BY customer_id ORDER BY sale_ts, transaction_id) AS starts_version
    FROM stored_sales
), numbered AS (
    SELECT *, count(*) FILTER (starts_version) OVER (
        PARTITION BY customer_id ORDER BY sale_ts, transaction_id) AS version_no
    FROM marked
)
SELECT customer_id, version_no, gender, age_group, min(sale_ts) AS valid_from,
       lead(min(sale_ts)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       count(*) AS transactions, sum(total_amount) AS revenue
FROM numbered
GROUP BY customer_id, version_no, gender, age_group
