WITH marks AS (
    SELECT day AS received_on,
           greatest(mark, (SELECT max(sale_ts)::DATE FROM {{clean}} WHERE received_on < day))
               AS mark_at_arrival
    FROM (SELECT DISTINCT received_on AS day FROM raw_sales), {{mark}}
)
SELECT transaction_id, src_seq, received_on, sale_ts, total_amount, mark_at_arrival,
       (mark_at_arrival - sale_ts::DATE)::INT AS days_behind
FROM {{clean|unseen}} JOIN marks USING (received_on)
WINDOW sale AS (PARTITION BY transaction_id)
QUALIFY src_seq = min(src_seq) OVER sale
    AND bool_and(coalesce(sale_ts <= mark_at_arrival, false)) OVER sale
