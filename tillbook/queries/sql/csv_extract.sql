SELECT * EXCLUDE (src_seq, received_on, extra_fields) FROM {{csv_feed}}
