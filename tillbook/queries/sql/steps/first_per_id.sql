-- The earliest row of each transaction id.
SELECT * EXCLUDE (src_seq, received_on)
FROM {{input}}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_seq) = 1
