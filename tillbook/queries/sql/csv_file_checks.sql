WITH files AS (
    SELECT file.file_name, coalesce(header.fields, []) AS names,
           count(record.fields) AS record_count,
           count(*) FILTER (len(record.fields) > len(header.fields)) AS overlong_records
    FROM (SELECT DISTINCT file_name FROM csv_lines) AS file
    LEFT JOIN {{csv_fields}} AS header ON header.file_name = file.file_name AND header.position = 1
    LEFT JOIN {{csv_fields}} AS record ON record.file_name = file.file_name AND record.position > 1
    GROUP BY ALL
), compared AS (
    SELECT *,
           array_to_string(list_filter(required, lambda n: NOT list_contains(names, n)), ',')
               AS missing_columns,
           len(list_filter(names, lambda n: NOT list_contains(required, n)))::INT AS extra_columns
    FROM files, {{csv_headers}}
)
SELECT file_name,
       CASE WHEN record_count = 0 THEN 'empty'
            WHEN overlong_records > 0 THEN 'malformed'
            WHEN missing_columns <> '' THEN 'missing_columns'
            ELSE 'ok' END AS status,
       record_count, overlong_records, missing_columns, extra_columns
FROM compared
