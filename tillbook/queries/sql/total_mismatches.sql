SELECT src_seq, transaction_id, total_amount AS stated_total,
       quantity * price_per_unit AS computed_total,
       round(stated_total - computed_total, 4) AS difference
FROM {{raw_feed|typed|judged}}
WHERE drop_reason IS NULL AND abs(difference) >= 0.01
