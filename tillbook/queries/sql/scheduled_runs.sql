-- The mark never moves back, so a row that is not new when it arrives never becomes new.
WITH runs AS (
    SELECT day,
           greatest(mark, (SELECT max(sale_ts)::DATE FROM {{clean}} WHERE received_on < day)) AS mark_before,
           greatest(mark, (SELECT max(sale_ts)::DATE FROM {{clean}} WHERE received_on <= day)) AS mark_after
    FROM (SELECT DISTINCT received_on AS day FROM raw_sales), {{mark}}
), batches AS (
    SELECT day, clean.*
    FROM runs JOIN {{clean}} AS clean ON received_on <= day
    WHERE mark_before IS NULL OR sale_ts > mark_before
), inserted AS (
    SELECT * FROM batches ANTI JOIN stored_sales USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY day, src_seq) = 1
), kept AS (
    SELECT day AS since, total_amount FROM inserted
    UNION ALL
    SELECT DATE '-infinity', total_amount FROM stored_sales
), counters AS (
    SELECT day, mark_after, sum(COLUMNS('rows'))::BIGINT
    FROM runs JOIN {{raw_feed|typed|judged|counted}} ON received_on <= day
    GROUP BY day, mark_after
)
SELECT run.day + INTERVAL 8 HOURS AS run_timestamp,
       run.* EXCLUDE (day, mark_after),
       (SELECT count(*) FROM batches WHERE batches.day = run.day) AS batch_rows,
       (SELECT count(*) FROM inserted WHERE inserted.day = run.day) AS rows_inserted,
       mark_after AS high_water_mark,
       (SELECT count(*) FROM kept WHERE since <= run.day) AS stored_rows,
       (SELECT coalesce(sum(total_amount), 0) FROM kept WHERE since <= run.day) AS stored_revenue
FROM counters AS run
WHERE rows_output_clean > 0
