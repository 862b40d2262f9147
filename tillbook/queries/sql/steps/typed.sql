-- Ids, times and numbers read from their text.
WITH trimmed AS (
    SELECT src_seq, received_on, file_name, extra_fields, customer_id, gender, product_category,
           trim(
               COLUMNS('^(transaction_id|sale_date|age|quantity|price_per_unit|total_amount)$'),
               ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
           )
    FROM {{input}}
)
SELECT src_seq, received_on, file_name, extra_fields, customer_id, gender, product_category,
       CASE WHEN regexp_full_match(transaction_id, '[+-]?\d+(\.0*)?')
            THEN try_cast(split_part(transaction_id, '.', 1) AS BIGINT) END AS transaction_id,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d:\d\d)?')
                 AND sale_date NOT LIKE '0000%'
            THEN try_strptime(sale_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS sale_ts,
       CASE WHEN regexp_full_match(
                     COLUMNS('^(age|quantity|price_per_unit|total_amount)$'),
                     '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN try_cast(COLUMNS('^(age|quantity|price_per_unit|total_amount)$') AS DOUBLE) END
FROM trimmed
