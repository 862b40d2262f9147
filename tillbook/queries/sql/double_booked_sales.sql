SELECT transaction_id, previous_id, customer_id, (micros // 1000000)::INT AS seconds_apart, total_amount
FROM (
    SELECT *, lag(transaction_id) OVER alike AS previous_id,
           epoch_us(sale_ts) - lag(epoch_us(sale_ts)) OVER alike AS micros
    FROM stored_sales
    WHERE sale_ts <> sale_ts::DATE
    WINDOW alike AS (
        PARTITION BY customer_id, gender, age, product_category, quantity, price_per_unit
        ORDER BY sale_ts, transaction_id)
)
WHERE micros <= 60000000
