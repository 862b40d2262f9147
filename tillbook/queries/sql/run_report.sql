WITH latest AS (
    SELECT count(*) AS total_runs, coalesce(arg_max(COLUMNS('rows'), run_id), 0),
           coalesce(arg_max(run_timestamp, run_id), TIMESTAMP '2025-04-01 08:00:00') AS run_timestamp
    FROM quality_log
)
SELECT 'overview' AS section, unnest(range(1, 8))::INT AS row_no,
       unnest(['total_runs', 'total_rows_input', 'duplicate_rows_dropped',
               'rows_dropped_null_required', 'rows_dropped_type_conversion', 'rows_output_clean',
               'total_rows_dropped']) AS label,
       unnest([total_runs, total_rows_input, duplicate_rows_dropped, rows_dropped_null_required,
               rows_dropped_type_conversion, rows_output_clean, total_rows_dropped])::DOUBLE AS amount,
       run_timestamp
FROM latest
UNION ALL
SELECT 'recent_runs', row_number() OVER (ORDER BY run_id)::INT,
       if(total_rows_dropped = 0, 'Clean', 'Issues'), total_rows_dropped, run_timestamp
FROM (FROM quality_log ORDER BY run_id DESC LIMIT 4)
UNION ALL
SELECT *, TIMESTAMP '2025-04-01 08:00:00' FROM {{standard_queries}}
UNION ALL
SELECT 'summary', row_number() OVER (ORDER BY label)::INT, label, metric_value, run_timestamp
FROM (SELECT *, concat_ws('|', metric, summary_date, dimension) AS label FROM {{summary_refresh}})
