SELECT raw.*, drop_reason,
       CASE drop_reason WHEN 'null_required' THEN null_fields
                        WHEN 'business_rule' THEN fields_out_of_range ELSE '' END AS failed_fields,
       if(drop_reason = 'duplicate', first_seq, NULL) AS duplicate_of
FROM raw_sales AS raw JOIN {{raw_feed|typed|judged}} USING (src_seq)
WHERE drop_reason IS NOT NULL
