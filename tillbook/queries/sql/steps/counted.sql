-- What each judged record adds to the seven drop counters.
SELECT received_on, file_name,
       1 AS total_rows_input,
       if(drop_reason = 'duplicate', 1, 0) AS duplicate_rows_dropped,
       if(drop_reason = 'null_required', 1, 0) AS rows_dropped_null_required,
       0 AS rows_dropped_type_conversion,
       if(drop_reason = 'business_rule', 1, 0) AS rows_dropped_business_rules,
       if(drop_reason IS NULL, 1, 0) AS rows_output_clean,
       if(drop_reason IS NULL, 0, 1) AS total_rows_dropped
FROM {{input}}
