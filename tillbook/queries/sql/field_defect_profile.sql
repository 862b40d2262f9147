WITH fields AS (
    SELECT raw.received_on,
           unnest(['transaction_id', 'sale_date', 'customer_id', 'gender', 'age', 'product_category',
                   'quantity', 'price_per_unit', 'total_amount']) AS field_name,
           unnest([raw.transaction_id, raw.sale_date, raw.customer_id, raw.gender, raw.age,
                   raw.product_category, raw.quantity, raw.price_per_unit, raw.total_amount]) AS text,
           unnest([t.transaction_id = t.transaction_id, t.sale_ts = t.sale_ts, true, true,
                   t.age BETWEEN 0 AND 120, true, t.quantity BETWEEN 0 AND 1000,
                   t.price_per_unit BETWEEN 0 AND 100000, t.total_amount = t.total_amount]) AS valid
    FROM {{raw_feed}} AS raw JOIN {{raw_feed|typed}} AS t USING (src_seq)
)
SELECT received_on, field_name,
       count(*) - count(text) AS missing_rows,
       count(text) FILTER (valid IS NULL) AS unreadable_rows,
       count(text) FILTER (NOT valid) AS out_of_range_rows,
       count(text) FILTER (valid) AS valid_rows,
       count(DISTINCT text) AS distinct_texts
FROM fields
GROUP BY ALL
