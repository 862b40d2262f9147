-- The feed with null in place of missing values.
SELECT src_seq, received_on, '' AS file_name, '' AS extra_fields,
       CASE WHEN NOT list_contains(markers, COLUMNS(raw.* EXCLUDE (src_seq, received_on)))
            THEN COLUMNS(raw.* EXCLUDE (src_seq, received_on)) END
FROM raw_sales AS raw, {{missing_markers}}
