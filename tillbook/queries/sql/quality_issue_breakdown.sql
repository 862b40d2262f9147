SELECT *
FROM (
    SELECT unnest(['Duplicates', 'Nulls', 'Type Errors', 'Business Rules']) AS issue,
           unnest([duplicate_rows_dropped, rows_dropped_null_required, rows_dropped_type_conversion,
                   rows_dropped_business_rules]) AS row_count
    FROM {{latest_run}}
)
WHERE row_count > 0
