WITH complete AS (
    SELECT min(src_seq) AS src_seq, * EXCLUDE (src_seq, received_on)
    FROM {{raw_feed}}
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT src_seq, complete.transaction_id, sale_ts, t.customer_id, clean_gender AS gender, t.age,
       clean_category AS product_category, t.quantity, t.price_per_unit,
       t.quantity * t.price_per_unit AS total_amount,
       CASE WHEN t.age < 18 THEN '<18'
            WHEN t.age BETWEEN 18 AND 25 THEN '18-25'
            WHEN t.age BETWEEN 26 AND 35 THEN '26-35'
            WHEN t.age BETWEEN 36 AND 45 THEN '36-45'
            WHEN t.age BETWEEN 46 AND 60 THEN '46-60'
            ELSE '60+' END AS age_group
FROM complete JOIN {{raw_feed|typed|labelled}} AS t USING (src_seq)
WHERE sale_ts IS NOT NULL AND t.age BETWEEN 0 AND 120 AND t.quantity BETWEEN 0 AND 1000
  AND t.price_per_unit BETWEEN 0 AND 100000
