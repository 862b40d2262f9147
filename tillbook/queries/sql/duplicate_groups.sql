SELECT first_seq, max(src_seq) AS last_seq, typed.transaction_id, count(*) AS copies,
       count(DISTINCT (raw.transaction_id, raw.sale_date, raw.customer_id, raw.gender, raw.age,
                       raw.product_category, raw.quantity, raw.price_per_unit, raw.total_amount))
           AS spellings,
       count(DISTINCT raw.received_on) AS deliveries
FROM raw_sales AS raw JOIN {{raw_feed|typed|judged}} AS typed USING (src_seq)
GROUP BY ALL
HAVING copies > 1
