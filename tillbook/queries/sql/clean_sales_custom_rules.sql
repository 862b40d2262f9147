WITH dates AS (
    SELECT src_seq, regexp_replace(sale_date, '^[\s\v]+|[\s\v]+$', '', 'g') AS text,
           CASE WHEN regexp_full_match(
                    text, '\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}|\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d')
                THEN try_strptime(text, ['%m/%d/%Y', '%d.%m.%Y', '%Y-%m-%dT%H:%M:%S']) END AS local
    FROM raw_sales
), records AS (
    SELECT min(src_seq) AS src_seq, transaction_id, coalesce(sale_ts, local) AS sale_ts,
           customer_id, gender, clean_gender, age, product_category, clean_category, quantity,
           price_per_unit, total_amount
    FROM {{raw_feed|typed|labelled}} JOIN dates USING (src_seq)
    GROUP BY ALL
)
SELECT src_seq, transaction_id, sale_ts, customer_id, clean_gender AS gender, age,
       clean_category AS product_category, quantity, price_per_unit,
       quantity * price_per_unit AS total_amount,
       CASE WHEN age < 30 THEN 'young' WHEN age < 60 THEN 'middle' ELSE 'senior' END AS age_group,
       month(sale_ts)::INT AS sale_month, year(sale_ts)::INT AS sale_year
FROM (SELECT * FROM records WHERE COLUMNS(*) IS NOT NULL)
WHERE age BETWEEN 16 AND 100 AND quantity BETWEEN 0.01 AND 500
  AND price_per_unit BETWEEN 0.01 AND 10000
