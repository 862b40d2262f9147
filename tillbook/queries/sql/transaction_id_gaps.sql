SELECT before_id + 1 AS gap_start, transaction_id - 1 AS gap_end,
       try_cast(transaction_id::HUGEINT - before_id - 1 AS BIGINT) AS missing_ids,
       before_ts, sale_ts AS after_ts
FROM (
    SELECT *, lag(transaction_id) OVER by_id AS before_id, lag(sale_ts) OVER by_id AS before_ts
    FROM stored_sales WINDOW by_id AS (ORDER BY transaction_id)
)
WHERE transaction_id::HUGEINT - before_id > 1
