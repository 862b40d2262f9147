SELECT sale.* EXCLUDE (received_on), original.null_fields AS repaired_field
FROM {{raw_feed|typed|repaired|judged|labelled|enriched|unseen}} AS sale
JOIN {{raw_feed|typed|judged}} AS original ON sale.src_seq = original.src_seq
WHERE sale.transaction_id NOT IN (SELECT transaction_id FROM {{clean}})
QUALIFY row_number() OVER (PARTITION BY sale.transaction_id ORDER BY sale.src_seq) = 1
