WITH screened AS (
    SELECT *, CASE WHEN drop_reason IS NOT NULL THEN drop_reason
                   WHEN sale_ts <= mark THEN 'before_mark'
                   WHEN transaction_id IN (SELECT transaction_id FROM stored_sales)
                       THEN 'already_stored' END AS stopped_as
    FROM {{raw_feed|typed|judged}}, {{mark}}
), outcomes AS (
    SELECT *, coalesce(stopped_as, if(
               src_seq = min(src_seq) OVER (PARTITION BY stopped_as, transaction_id),
               'inserted', 'repeated_id')) AS outcome
    FROM screened
)
SELECT received_on, outcome, count(*) AS row_count,
       sum(quantity * price_per_unit) FILTER (drop_reason IS NULL) AS revenue
FROM outcomes
GROUP BY ALL
